-- needs: user_features_mart
-- Monthly cohorts of mart rows by month of first order in 2023.
SELECT CAST(month(first_order_ts) AS INTEGER) AS month_num,
       strftime(first_order_ts, '%b %Y') AS month_name,
       COUNT(DISTINCT user_id)::BIGINT AS users_count,
       SUM(total_orders)::BIGINT AS orders_count,
       ROUND(AVG(avg_order_cost), 2)::DOUBLE AS avg_order_cost,
       ROUND(AVG(avg_order_rating), 2)::DOUBLE AS avg_order_rating,
       CAST(ROUND((100.0 * SUM(used_money_transfer) / COUNT(DISTINCT user_id))::DECIMAL(38,10), 1)::DECIMAL(38,1) AS VARCHAR) || '%' AS used_money_transfer_percent,
       CAST(FLOOR(AVG(epoch_us(last_order_ts) - epoch_us(first_order_ts)) / 1e6 / 86400) AS BIGINT) || ' days ' ||
       CAST(FLOOR((AVG(epoch_us(last_order_ts) - epoch_us(first_order_ts)) / 1e6
                   - FLOOR(AVG(epoch_us(last_order_ts) - epoch_us(first_order_ts)) / 1e6 / 86400) * 86400) / 3600) AS BIGINT) || ' hours' AS avg_lifetime
FROM user_features_mart
WHERE first_order_ts >= TIMESTAMP '2023-01-01' AND first_order_ts < TIMESTAMP '2024-01-01'
GROUP BY 1, 2
