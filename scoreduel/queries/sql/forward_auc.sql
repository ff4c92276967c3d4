-- A good row beats the bad rows of its group that score lower, and half of those level with it.
WITH judged AS (
    SELECT fico_score, vs4_trimerge, later.reporting_period, CAST(later.months > 0 AS INT) AS bad
    FROM cohort JOIN standing_reports later USING (loan_identifier)
    WHERE is_delinquent = 0 AND later.months IS NOT NULL
), placed AS (
    SELECT reporting_period, bad,
           sum(bad) OVER (PARTITION BY reporting_period ORDER BY fico_score)
               - sum(bad) OVER (PARTITION BY reporting_period, fico_score) / 2 AS fico_beaten,
           sum(bad) OVER (PARTITION BY reporting_period ORDER BY vs4_trimerge)
               - sum(bad) OVER (PARTITION BY reporting_period, vs4_trimerge) / 2 AS vs4_beaten
    FROM judged
)
SELECT reporting_period, count(*) AS loan_count, count(*) FILTER (bad = 1) AS delinquent_count,
       avg(fico_beaten) FILTER (bad = 0) / nullif(sum(bad), 0) AS fico_auc,
       avg(vs4_beaten) FILTER (bad = 0) / nullif(sum(bad), 0) AS vs4_auc
FROM placed
GROUP BY reporting_period
