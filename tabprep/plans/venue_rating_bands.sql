-- needs: venues_clean
-- Share of each category's banded venues per rating band.
WITH b AS (SELECT category, CASE WHEN rating >= 0 AND rating < 3 THEN 'Низкая' WHEN rating >= 3 AND rating < 4 THEN 'Средняя'
                                 WHEN rating >= 4 AND rating < 4.5 THEN 'Высокая' WHEN rating >= 4.5 AND rating < 5.1 THEN 'Очень высокая' END AS band
           FROM venues_clean),
bands AS (SELECT DISTINCT band FROM b WHERE band IS NOT NULL),
cats AS (SELECT DISTINCT category FROM venues_clean WHERE category IS NOT NULL),
n AS (SELECT category, band, COUNT(*) AS k FROM b WHERE band IS NOT NULL AND category IS NOT NULL GROUP BY ALL)
SELECT c.category, bands.band,
       COALESCE(COALESCE(n.k, 0)::DOUBLE / NULLIF(SUM(COALESCE(n.k, 0)) OVER (PARTITION BY c.category), 0), 0.0) AS share
FROM cats c CROSS JOIN bands LEFT JOIN n ON n.category = c.category AND n.band = bands.band
