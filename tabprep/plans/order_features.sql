-- Order-grain features of every closed order.
WITH r AS (
  SELECT order_id,
         AVG(CASE WHEN review_score > 5 THEN review_score // 10 ELSE review_score END)::DOUBLE AS order_score
  FROM order_reviews GROUP BY order_id
), i AS (
  SELECT order_id, SUM(price + delivery_cost)::DECIMAL(38,2) AS cost FROM order_items GROUP BY order_id
), p AS (
  SELECT order_id,
         MAX(payment_installments) > 1 AS is_installment,
         BOOL_OR(payment_type = 'промокод') AS is_promo,
         BOOL_OR(payment_type = 'денежный перевод' AND payment_sequential IN (1, 2)) AS has_money_transfer
  FROM order_payments GROUP BY order_id
)
SELECT o.order_id, o.order_status, r.order_score, i.cost, p.is_installment, p.is_promo, p.has_money_transfer
FROM ecom_orders o
LEFT JOIN r ON r.order_id = o.order_id
LEFT JOIN i ON i.order_id = o.order_id
LEFT JOIN p ON p.order_id = o.order_id
WHERE o.order_status IN ('Доставлено', 'Отменено')
