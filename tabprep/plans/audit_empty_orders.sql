-- Closed orders without items, with the number of such orders per status.
SELECT order_id, order_status, COUNT(*) OVER (PARTITION BY order_status)::BIGINT AS empty_in_status
FROM ecom_orders o
WHERE order_status IN ('Доставлено', 'Отменено')
  AND NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
