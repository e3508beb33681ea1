-- Accounts joined to clients on userid, with snake-case names and a balance-present flag.
SELECT a.userid, a.score::SMALLINT AS score, a.Objects::TINYINT AS objects, a.Balance AS balance,
       a.Products::TINYINT AS products, a.CreditCard::TINYINT AS credit_card, a.Loyalty::TINYINT AS loyalty,
       a.estimated_salary, a.Churn::TINYINT AS churn, CAST(a.Balance IS NOT NULL AS INTEGER) AS is_balance,
       c.LastName AS last_name, c.FirstName AS first_name, c.City AS city, c.Gender AS gender, c.Age::TINYINT AS age
FROM bank_accounts a JOIN bank_clients c ON a.userid = c.userid
