-- Each distinct raw review score beside its value on the 1-5 scale.
SELECT review_score,
       CAST(CASE WHEN review_score >= 10 THEN review_score // 10 ELSE review_score END AS INTEGER) AS rescaled_score,
       COUNT(*)::BIGINT AS reviews
FROM order_reviews GROUP BY review_score
