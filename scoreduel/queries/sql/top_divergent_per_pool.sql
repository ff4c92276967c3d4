SELECT pool_id,
       row_number() OVER (PARTITION BY pool_id ORDER BY abs(score_difference) DESC, loan_identifier) AS place,
       loan_identifier, fico_score, vs4_trimerge, score_difference
FROM valid_loans WHERE pool_id IS NOT NULL AND score_difference IS NOT NULL
QUALIFY place <= 10
