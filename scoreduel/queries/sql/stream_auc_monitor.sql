-- A good row beats the bad rows of its group that score lower, and half of those level with it.
WITH judged AS (
    SELECT fico_score, vs4_trimerge, is_delinquent AS bad,
           CAST(make_timestamp(epoch_us(reported_at)) AS DATE) - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
    FROM cohort WHERE reported_at IS NOT NULL
), placed AS (
    SELECT window_start, bad,
           sum(bad) OVER (PARTITION BY window_start ORDER BY fico_score)
               - sum(bad) OVER (PARTITION BY window_start, fico_score) / 2 AS fico_beaten,
           sum(bad) OVER (PARTITION BY window_start ORDER BY vs4_trimerge)
               - sum(bad) OVER (PARTITION BY window_start, vs4_trimerge) / 2 AS vs4_beaten
    FROM judged
)
SELECT window_start, count(*) AS loan_count, count(*) FILTER (bad = 1) AS delinquent_count,
       avg(fico_beaten) FILTER (bad = 0) / nullif(sum(bad), 0) AS fico_auc,
       avg(vs4_beaten) FILTER (bad = 0) / nullif(sum(bad), 0) AS vs4_auc
FROM placed
GROUP BY window_start
