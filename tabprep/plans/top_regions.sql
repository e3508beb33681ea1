-- The three regions with most closed orders, ranked; ties by region, null last.
SELECT CAST(row_number() OVER (ORDER BY closed_orders DESC, region ASC NULLS LAST) AS INTEGER) AS rank,
       region, closed_orders
FROM (
  SELECT u.region, COUNT(*)::BIGINT AS closed_orders
  FROM ecom_orders o JOIN ecom_users u ON o.buyer_id = u.buyer_id
  WHERE o.order_status IN ('Доставлено', 'Отменено')
  GROUP BY u.region
  ORDER BY closed_orders DESC, region ASC NULLS LAST
  LIMIT 3
) t
