-- needs: churn_prepare
-- Clients and churn per combination of any of six features; open features are null.
WITH c AS (SELECT city, gender, (age // 10 * 10)::INTEGER AS age_from, products::INTEGER AS products,
                  loyalty::INTEGER AS loyalty, is_balance, churn FROM churn_prepare)
SELECT city, gender, age_from, products, loyalty, is_balance, COUNT(*)::BIGINT AS clients,
       SUM(churn)::BIGINT AS churned, SUM(churn)::DOUBLE / COUNT(*) AS churn_rate
FROM c GROUP BY CUBE (city, gender, age_from, products, loyalty, is_balance)
