-- Exact interpolated quartiles and 99th percentile of non-empty closed order costs.
WITH c AS (
  SELECT i.order_id, SUM(price + delivery_cost)::DOUBLE AS cost
  FROM order_items i
  WHERE i.order_id IN (SELECT order_id FROM ecom_orders WHERE order_status IN ('Доставлено', 'Отменено'))
  GROUP BY i.order_id
)
SELECT 0.25::DOUBLE AS p, quantile_cont(cost, 0.25) AS cost FROM c
UNION ALL SELECT 0.5, quantile_cont(cost, 0.5) FROM c
UNION ALL SELECT 0.75, quantile_cont(cost, 0.75) FROM c
UNION ALL SELECT 0.99, quantile_cont(cost, 0.99) FROM c
