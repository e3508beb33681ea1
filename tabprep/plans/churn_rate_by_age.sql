-- needs: churn_prepare
-- Churn rate at each age beside the overall rate.
SELECT age::INTEGER AS age, COUNT(*)::BIGINT AS clients, AVG(churn)::DOUBLE AS churn_rate,
       (SELECT AVG(churn) FROM churn_prepare)::DOUBLE AS overall_rate
FROM churn_prepare GROUP BY age
