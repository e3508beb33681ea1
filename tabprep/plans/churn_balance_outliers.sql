-- needs: churn_prepare
-- Clients whose balance lies outside the box-plot fences.
WITH q AS (SELECT quantile_cont(balance, 0.25) AS q1, quantile_cont(balance, 0.75) AS q3
           FROM churn_prepare WHERE balance IS NOT NULL)
SELECT userid, balance, CAST(churn AS INTEGER) AS churn FROM churn_prepare, q
WHERE balance < q1 - 1.5 * (q3 - q1) OR balance > q3 + 1.5 * (q3 - q1)
