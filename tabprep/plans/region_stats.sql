-- needs: user_features_mart
-- Per mart region: users, orders, mean cost, instalment and promo shares of orders, share of users who cancelled.
SELECT region, COUNT(*)::BIGINT AS users_count, SUM(total_orders)::BIGINT AS orders_count,
       ROUND(AVG(avg_order_cost), 2)::DOUBLE AS avg_order_cost,
       CAST(ROUND((100.0 * SUM(num_installment_orders) / SUM(total_orders))::DECIMAL(38,10), 2)::DECIMAL(38,2) AS VARCHAR) || '%' AS installment_orders_percent,
       CAST(ROUND((100.0 * SUM(num_orders_with_promo) / SUM(total_orders))::DECIMAL(38,10), 2)::DECIMAL(38,2) AS VARCHAR) || '%' AS promo_orders_percent,
       CAST(ROUND((100.0 * AVG(used_cancel))::DECIMAL(38,10), 2)::DECIMAL(38,2) AS VARCHAR) || '%' AS cancelled_users_percent
FROM user_features_mart
GROUP BY region
