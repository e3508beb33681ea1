-- Sum and product of instalment counts per order; 0 and 0 without values.
SELECT o.order_id, COALESCE(SUM(p.payment_installments), 0)::BIGINT AS installments_sum,
       CASE WHEN COUNT(p.payment_installments) = 0 THEN 0.0
            ELSE PRODUCT(p.payment_installments::DOUBLE) END AS installments_product
FROM ecom_orders o LEFT JOIN order_payments p ON p.order_id = o.order_id AND p.payment_installments IS NOT NULL
GROUP BY o.order_id
