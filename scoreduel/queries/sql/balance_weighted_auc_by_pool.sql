-- A current row beats the delinquent balance below it, and half of that level with it.
SELECT pool_id, count(*) AS loan_count, sum(original_upb) AS upb_total, sum(bad) AS delinquent_upb,
       sum(good * fico_beaten) / nullif(sum(good) * sum(bad), 0) AS fico_auc,
       sum(good * vs4_beaten) / nullif(sum(good) * sum(bad), 0) AS vs4_auc
FROM (
    SELECT *, is_delinquent * original_upb AS bad, CAST(original_upb - bad AS DOUBLE) AS good,
           sum(bad) OVER (PARTITION BY pool_id ORDER BY fico_score)
               - sum(bad) OVER (PARTITION BY pool_id, fico_score) / 2 AS fico_beaten,
           sum(bad) OVER (PARTITION BY pool_id ORDER BY vs4_trimerge)
               - sum(bad) OVER (PARTITION BY pool_id, vs4_trimerge) / 2 AS vs4_beaten
    FROM cohort WHERE original_upb > 0
)
GROUP BY pool_id
