-- needs: user_features_mart
SELECT user_id, region, recency_days::INT AS recency_days, total_orders, spend,
       1 + (5 * (RANK() OVER (ORDER BY recency_days DESC) - 1)) // COUNT(*) OVER () AS recency_score,
       1 + (5 * (RANK() OVER (ORDER BY total_orders) - 1)) // COUNT(*) OVER () AS order_score,
       1 + (5 * (RANK() OVER (ORDER BY spend) - 1)) // COUNT(*) OVER () AS spend_score,
       RANK() OVER (ORDER BY spend DESC) AS spend_rank
FROM (SELECT *, MAX(last_order_ts::DATE) OVER () - last_order_ts::DATE AS recency_days,
             COALESCE(total_order_costs, 0) AS spend
      FROM user_features_mart)
