-- needs: order_features
SELECT order_id, user_id, (order_status = 'Отменено')::INT AS cancelled,
       COUNT(*) OVER earlier AS previous_orders,
       COALESCE(SUM((order_status = 'Отменено')::INT) OVER earlier, 0) AS previous_cancelled,
       order_purchase_ts::DATE - (MAX(order_purchase_ts) OVER earlier)::DATE AS days_since_previous,
       SUM(CASE WHEN order_status = 'Доставлено' THEN cost END) OVER earlier AS previous_costs,
       AVG(order_score) OVER earlier AS avg_previous_rating
FROM order_features JOIN ecom_orders USING (order_id, order_status) JOIN ecom_users USING (buyer_id)
WHERE user_id IS NOT NULL
WINDOW earlier AS (PARTITION BY user_id ORDER BY order_purchase_ts
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
