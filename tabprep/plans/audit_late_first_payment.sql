-- Closed orders whose payment sequence does not start at 1.
SELECT p.order_id, COUNT(*)::BIGINT AS payment_rows, MIN(payment_sequential)::INTEGER AS min_sequential,
       MAX(payment_sequential)::INTEGER AS max_sequential
FROM order_payments p JOIN ecom_orders o ON o.order_id = p.order_id
WHERE o.order_status IN ('Доставлено', 'Отменено')
GROUP BY p.order_id HAVING MIN(payment_sequential) > 1
