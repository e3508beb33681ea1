-- Null count and percent per column of venues left-joined to prices.
WITH j AS (SELECT v.*, p.price, p.avg_bill, p.middle_avg_bill, p.middle_coffee_cup
           FROM venues v LEFT JOIN venue_prices p ON p.id = v.id)
SELECT column_name, missing, ROUND_EVEN(100.0 * missing / n, 2)::DOUBLE AS missing_percent FROM (
  UNPIVOT (SELECT COUNT(*) AS n, COUNT(*) - COUNT(id) AS id, COUNT(*) - COUNT(name) AS name,
                  COUNT(*) - COUNT(category) AS category, COUNT(*) - COUNT(address) AS address,
                  COUNT(*) - COUNT(district) AS district, COUNT(*) - COUNT(hours) AS hours,
                  COUNT(*) - COUNT(rating) AS rating, COUNT(*) - COUNT(chain) AS chain, COUNT(*) - COUNT(seats) AS seats,
                  COUNT(*) - COUNT(price) AS price, COUNT(*) - COUNT(avg_bill) AS avg_bill,
                  COUNT(*) - COUNT(middle_avg_bill) AS middle_avg_bill, COUNT(*) - COUNT(middle_coffee_cup) AS middle_coffee_cup
           FROM j)
  ON id, name, category, address, district, hours, rating, chain, seats, price, avg_bill, middle_avg_bill, middle_coffee_cup
  INTO NAME column_name VALUE missing) u
WHERE missing > 0
