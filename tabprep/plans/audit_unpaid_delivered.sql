-- Delivered orders without a payment row.
SELECT order_id FROM ecom_orders o
WHERE order_status = 'Доставлено'
  AND NOT EXISTS (SELECT 1 FROM order_payments p WHERE p.order_id = o.order_id AND p.payment_sequential IS NOT NULL)
