WITH payments AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id, payment_sequential, payment_type, payment_installments) AS copy
    FROM order_payments
), rejected AS (
    SELECT 'ecom_orders' AS source_table, order_id, 'no_parent' AS reason
    FROM ecom_orders o WHERE NOT EXISTS (SELECT 1 FROM ecom_users u WHERE u.buyer_id = o.buyer_id)
    UNION ALL
    SELECT 'order_items', order_id, 'no_parent' FROM order_items WHERE order_id NOT IN (SELECT order_id FROM ecom_orders)
    UNION ALL
    SELECT 'order_reviews', order_id, 'no_parent' FROM order_reviews WHERE order_id NOT IN (SELECT order_id FROM ecom_orders)
    UNION ALL
    SELECT 'order_payments', order_id, CASE WHEN order_id IN (SELECT order_id FROM ecom_orders) THEN 'repeated' ELSE 'no_parent' END
    FROM payments WHERE copy > 1 OR order_id NOT IN (SELECT order_id FROM ecom_orders)
)
SELECT source_table, order_id, reason, COUNT(*) AS rejected_rows FROM rejected GROUP BY ALL
