-- needs: user_features_mart
-- The 15 mart rows with the highest mean order cost among users with three or more orders.
SELECT region, user_id, CAST(RANK() OVER (ORDER BY avg_order_cost DESC NULLS FIRST) AS INTEGER) AS rank,
       total_orders, ROUND(avg_order_cost, 2)::DOUBLE AS avg_order_cost
FROM (SELECT * FROM user_features_mart WHERE total_orders >= 3
      ORDER BY avg_order_cost DESC NULLS FIRST, user_id, region LIMIT 15) t
