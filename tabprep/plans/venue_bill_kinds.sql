-- needs: venues_clean
-- Bill text kinds by the label before the first colon.
SELECT split_part(avg_bill, ':', 1) AS kind, COUNT(*)::BIGINT AS rows FROM venues_clean GROUP BY 1
