-- needs: venues_clean
-- Bills parsed from text, filled from the price-class median; price classes filled from the nearest median.
WITH p AS (SELECT id, price,
                  CAST(ROUND_EVEN(CASE WHEN len(regexp_extract_all(avg_bill, '[0-9]+')) >= 2
                                       THEN (CAST(regexp_extract_all(avg_bill, '[0-9]+')[1] AS DOUBLE) + CAST(regexp_extract_all(avg_bill, '[0-9]+')[2] AS DOUBLE)) / 2
                                       ELSE CAST(regexp_extract_all(avg_bill, '[0-9]+')[1] AS DOUBLE) END, 0) AS INTEGER) AS parsed_bill
           FROM venues_clean),
m AS (SELECT price, ROUND_EVEN(quantile_cont(parsed_bill, 0.5), 0) AS med FROM p
      WHERE price IS NOT NULL AND parsed_bill IS NOT NULL GROUP BY price),
f AS (SELECT p.id, p.price, p.parsed_bill, CAST(COALESCE(p.parsed_bill, m.med) AS INTEGER) AS filled_bill
      FROM p LEFT JOIN m ON m.price = p.price),
c AS (SELECT price, quantile_cont(filled_bill, 0.5) AS med FROM f
      WHERE price IS NOT NULL AND filled_bill IS NOT NULL GROUP BY price)
SELECT f.id, f.parsed_bill, f.filled_bill,
       COALESCE(f.price, CASE WHEN f.filled_bill IS NOT NULL THEN
         (SELECT c.price FROM c ORDER BY abs(f.filled_bill - c.med), c.price LIMIT 1) END) AS filled_price
FROM f
