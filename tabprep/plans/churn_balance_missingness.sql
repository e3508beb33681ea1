-- Account statistics split by whether the balance is recorded.
SELECT CAST(Balance IS NOT NULL AS INTEGER) AS is_balance, AVG(score) AS score_mean,
       quantile_cont(Objects, 0.5)::DOUBLE AS objects_median, quantile_cont(Products, 0.5)::DOUBLE AS products_median,
       AVG(CreditCard) AS credit_card_mean, AVG(Loyalty) AS loyalty_mean, AVG(Churn) AS churn_mean,
       AVG(estimated_salary) AS estimated_salary_mean
FROM bank_accounts GROUP BY 1
