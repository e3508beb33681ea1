-- Closed orders, cancellations and cost of delivered orders per purchase month.
WITH c AS (SELECT order_id, SUM(price + delivery_cost) AS cost FROM order_items GROUP BY order_id)
SELECT date_trunc('month', order_purchase_ts)::DATE AS month, COUNT(*)::BIGINT AS closed_orders,
       AVG((order_status = 'Отменено')::INTEGER)::DOUBLE AS cancelled_share,
       (SUM(cost) FILTER (WHERE order_status = 'Доставлено'))::DECIMAL(38,2) AS total_order_costs,
       (AVG(cost) FILTER (WHERE order_status = 'Доставлено'))::DOUBLE AS avg_order_cost
FROM ecom_orders LEFT JOIN c USING (order_id) WHERE order_status IN ('Доставлено', 'Отменено') GROUP BY 1
