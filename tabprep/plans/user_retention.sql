-- Users of each first-order month who order again so many months later.
WITH o AS (SELECT user_id, date_trunc('month', order_purchase_ts)::DATE AS month
           FROM ecom_orders JOIN ecom_users USING (buyer_id)
           WHERE order_status IN ('Доставлено', 'Отменено') AND user_id IS NOT NULL),
f AS (SELECT user_id, MIN(month) AS cohort_month FROM o GROUP BY user_id),
n AS (SELECT cohort_month, COUNT(*) AS cohort_users FROM f GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, n.cohort_users::BIGINT AS cohort_users,
       COUNT(DISTINCT user_id)::BIGINT AS active_users, COUNT(DISTINCT user_id)::DOUBLE / n.cohort_users AS retention
FROM o JOIN f USING (user_id) JOIN n USING (cohort_month) GROUP BY cohort_month, month, n.cohort_users
