-- needs: churn_prepare
-- Mean and median age per churn group.
SELECT CAST(churn AS INTEGER) AS churn, COUNT(*)::BIGINT AS clients, AVG(age)::DOUBLE AS mean_age,
       quantile_cont(age, 0.5)::DOUBLE AS median_age
FROM churn_prepare GROUP BY 1
