-- Orders of any status without a review row.
SELECT order_id, order_status FROM ecom_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_reviews r WHERE r.order_id = o.order_id)
