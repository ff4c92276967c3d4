-- A good row beats the bad rows of its group that score lower, and half of those level with it.
WITH judged AS (
    SELECT *, is_delinquent AS bad FROM cohort
), placed AS (
    SELECT acquisition_quarter, bad,
           sum(bad) OVER (PARTITION BY acquisition_quarter ORDER BY fico_score)
               - sum(bad) OVER (PARTITION BY acquisition_quarter, fico_score) / 2 AS fico_beaten,
           sum(bad) OVER (PARTITION BY acquisition_quarter ORDER BY vs4_trimerge)
               - sum(bad) OVER (PARTITION BY acquisition_quarter, vs4_trimerge) / 2 AS vs4_beaten
    FROM judged
)
SELECT acquisition_quarter, count(*) AS loan_count, count(*) FILTER (bad = 1) AS delinquent_count,
       avg(fico_beaten) FILTER (bad = 0) / nullif(sum(bad), 0) AS fico_auc,
       avg(vs4_beaten) FILTER (bad = 0) / nullif(sum(bad), 0) AS vs4_auc,
       CASE sign(vs4_auc - fico_auc) WHEN 1 THEN 'vs4' WHEN -1 THEN 'fico' WHEN 0 THEN 'tie' END AS winner
FROM placed
GROUP BY acquisition_quarter
