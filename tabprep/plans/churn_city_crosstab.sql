-- needs: churn_prepare
-- Clients who stayed and who left per city.
SELECT city, COUNT(*) FILTER (WHERE churn = 0)::BIGINT AS stayed, COUNT(*) FILTER (WHERE churn = 1)::BIGINT AS churned
FROM churn_prepare WHERE city IS NOT NULL GROUP BY city
