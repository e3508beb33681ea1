-- needs: churn_prepare
WITH numbers AS (
    UNPIVOT (SELECT churn, balance::DOUBLE AS balance, estimated_salary::DOUBLE AS estimated_salary, score::DOUBLE AS score
             FROM churn_prepare)
    ON balance, estimated_salary, score INTO NAME feature VALUE a
), curves AS (
    SELECT feature, churn, COUNT(*) AS n, STDDEV_SAMP(a) * COUNT(*) ** -0.2 AS h, MIN(a) AS lo, MAX(a) AS hi
    FROM numbers GROUP BY ALL HAVING COUNT(*) >= 2 AND MIN(a) < MAX(a)
), points AS (
    SELECT *, lo - (hi - lo) / 2 + point_index * 2 * (hi - lo) / 999 AS x
    FROM curves, (SELECT range::INT AS point_index FROM range(1000))
)
SELECT feature, churn::INT AS churn, point_index, x, SUM(EXP(-0.5 * ((x - a) / h) ** 2)) / (n * h * SQRT(2 * PI())) AS density
FROM points JOIN numbers USING (feature, churn)
GROUP BY feature, churn, point_index, x, n, h
