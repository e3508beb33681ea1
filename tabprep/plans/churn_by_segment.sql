-- needs: churn_prepare
-- Churn rate per value of each client feature, beside the overall rate.
SELECT feature, value, COUNT(*)::BIGINT AS clients, AVG(churn)::DOUBLE AS churn_rate,
       (SELECT AVG(churn)::DOUBLE FROM churn_prepare) AS overall_rate
FROM (
  SELECT 'city' AS feature, city AS value, churn FROM churn_prepare
  UNION ALL SELECT 'objects', CAST(objects AS VARCHAR), churn FROM churn_prepare
  UNION ALL SELECT 'gender', gender, churn FROM churn_prepare
  UNION ALL SELECT 'credit_card', CAST(credit_card AS VARCHAR), churn FROM churn_prepare
  UNION ALL SELECT 'loyalty', CAST(loyalty AS VARCHAR), churn FROM churn_prepare
  UNION ALL SELECT 'products', CAST(products AS VARCHAR), churn FROM churn_prepare
  UNION ALL SELECT 'is_balance', CAST(is_balance AS VARCHAR), churn FROM churn_prepare
) t
WHERE value IS NOT NULL
GROUP BY feature, value
