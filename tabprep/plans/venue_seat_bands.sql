-- needs: venues_clean
-- Seat bands per category with percents.
SELECT category, total_rows, seats_na, seats_0, seats_lt_5, seats_5_1000, seats_ge_1000,
       ROUND_EVEN(100.0 * seats_na / total_rows, 2)::DOUBLE AS seats_na_pct,
       ROUND_EVEN(100.0 * seats_0 / total_rows, 2)::DOUBLE AS seats_0_pct,
       ROUND_EVEN(100.0 * seats_lt_5 / total_rows, 2)::DOUBLE AS seats_lt_5_pct,
       ROUND_EVEN(100.0 * seats_5_1000 / total_rows, 2)::DOUBLE AS seats_5_1000_pct,
       ROUND_EVEN(100.0 * seats_ge_1000 / total_rows, 2)::DOUBLE AS seats_ge_1000_pct
FROM (SELECT category, COUNT(*)::BIGINT AS total_rows,
             COUNT(*) FILTER (WHERE seats IS NULL)::BIGINT AS seats_na,
             COUNT(*) FILTER (WHERE seats = 0)::BIGINT AS seats_0,
             COUNT(*) FILTER (WHERE seats < 5)::BIGINT AS seats_lt_5,
             COUNT(*) FILTER (WHERE seats >= 5 AND seats < 1000)::BIGINT AS seats_5_1000,
             COUNT(*) FILTER (WHERE seats >= 1000)::BIGINT AS seats_ge_1000
      FROM venues_clean WHERE category IS NOT NULL GROUP BY category) t
