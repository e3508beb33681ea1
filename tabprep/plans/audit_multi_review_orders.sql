-- Closed orders with more than one review row, with the spread of raw scores.
SELECT r.order_id, COUNT(*)::BIGINT AS review_rows, MIN(review_score) AS min_score, MAX(review_score) AS max_score
FROM order_reviews r JOIN ecom_orders o ON o.order_id = r.order_id
WHERE o.order_status IN ('Доставлено', 'Отменено')
GROUP BY r.order_id HAVING COUNT(*) > 1
