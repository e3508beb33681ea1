-- needs: order_features
SELECT s.seller_id, COUNT(*) AS orders, AVG((f.order_status = 'Отменено')::INT) AS cancelled_share,
       COALESCE(SUM(CASE WHEN f.order_status = 'Доставлено' THEN s.price END), 0) AS revenue,
       revenue::DOUBLE / NULLIF(SUM(COALESCE(SUM(CASE WHEN f.order_status = 'Доставлено' THEN s.price END), 0)) OVER (), 0)::DOUBLE
           AS revenue_share,
       AVG(f.order_score) AS avg_rating
FROM (SELECT order_id, seller_id, SUM(price) AS price FROM order_items GROUP BY ALL) s JOIN order_features f USING (order_id)
GROUP BY s.seller_id
