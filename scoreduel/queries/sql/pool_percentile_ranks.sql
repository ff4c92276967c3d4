SELECT loan_identifier, pool_id, count(*) OVER (PARTITION BY pool_id) AS pool_size,
       (rank() OVER by_fico - 1 + count(*) OVER by_fico) / (2 * pool_size) AS fico_percentile,
       (rank() OVER by_vs4 - 1 + count(*) OVER by_vs4) / (2 * pool_size) AS vs4_percentile
FROM valid_loans WHERE pool_id IS NOT NULL AND score_difference IS NOT NULL
WINDOW by_fico AS (PARTITION BY pool_id ORDER BY fico_score),
       by_vs4 AS (PARTITION BY pool_id ORDER BY vs4_trimerge)
