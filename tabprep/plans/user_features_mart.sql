-- The customer feature mart: closed orders with their rating, cost and payment facts, then one grouping.
WITH busiest AS (
  SELECT region FROM ecom_orders JOIN ecom_users USING (buyer_id)
  WHERE order_status IN ('Доставлено', 'Отменено')
  GROUP BY region ORDER BY count(*) DESC, region NULLS LAST LIMIT 3
), order_facts AS (
  SELECT user_id, region, order_purchase_ts AS bought, order_status = 'Отменено' AS cancelled,
    (SELECT avg(if(review_score > 5, review_score // 10, review_score))
     FROM order_reviews r WHERE r.order_id = o.order_id) AS stars,
    (SELECT sum(price + delivery_cost) FROM order_items i WHERE i.order_id = o.order_id) AS cost,
    (SELECT max(payment_installments) > 1 FROM order_payments p WHERE p.order_id = o.order_id) AS in_parts,
    (SELECT bool_or(payment_type = 'промокод') FROM order_payments p WHERE p.order_id = o.order_id) AS with_code,
    (SELECT bool_or(payment_type = 'денежный перевод' AND payment_sequential BETWEEN 1 AND 2)
     FROM order_payments p WHERE p.order_id = o.order_id) AS by_transfer
  FROM ecom_orders o JOIN ecom_users USING (buyer_id)
  WHERE order_status IN ('Доставлено', 'Отменено') AND user_id IS NOT NULL AND region IN (FROM busiest)
)
SELECT user_id, region, min(bought) AS first_order_ts, max(bought) AS last_order_ts,
  (max(bought)::DATE - min(bought)::DATE)::INTEGER AS lifetime,
  count(*) AS total_orders, avg(stars) AS avg_order_rating, count(stars) AS num_orders_with_rating,
  count(*) FILTER (cancelled) AS num_canceled_orders, avg(cancelled::INTEGER) AS canceled_orders_ratio,
  sum(cost) FILTER (NOT cancelled)::DECIMAL(38, 2) AS total_order_costs,
  avg(cost::DOUBLE) FILTER (NOT cancelled) AS avg_order_cost,
  count(*) FILTER (in_parts) AS num_installment_orders, count(*) FILTER (with_code) AS num_orders_with_promo,
  bool_or(by_transfer)::INTEGER AS used_money_transfer, bool_or(in_parts)::INTEGER AS used_installments,
  bool_or(cancelled)::INTEGER AS used_cancel
FROM order_facts GROUP BY user_id, region
