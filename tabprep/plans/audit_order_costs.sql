-- Cost distribution and cost bands of non-empty closed orders.
WITH c AS (
  SELECT i.order_id, SUM(price + delivery_cost)::DECIMAL(38,2) AS cost
  FROM order_items i
  WHERE i.order_id IN (SELECT order_id FROM ecom_orders WHERE order_status IN ('Доставлено', 'Отменено'))
  GROUP BY i.order_id
)
SELECT COUNT(*)::BIGINT AS orders, AVG(cost::DOUBLE) AS avg_cost, quantile_cont(cost::DOUBLE, 0.5) AS median_cost,
       MIN(cost) AS min_cost, MAX(cost) AS max_cost,
       COUNT(*) FILTER (WHERE cost > 100000)::BIGINT AS extra_high_orders,
       COUNT(*) FILTER (WHERE cost > 15000)::BIGINT AS very_high_orders,
       COUNT(*) FILTER (WHERE cost > 5522 AND cost <= 15000)::BIGINT AS high_orders,
       COUNT(*) FILTER (WHERE cost > 1500 AND cost <= 5522)::BIGINT AS normal_orders,
       COUNT(*) FILTER (WHERE cost >= 700 AND cost <= 1500)::BIGINT AS low_orders,
       COUNT(*) FILTER (WHERE cost < 700)::BIGINT AS very_low_orders
FROM c
