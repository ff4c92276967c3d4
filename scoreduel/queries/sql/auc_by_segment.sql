-- A good row beats the bad rows of its group that score lower, and half of those level with it.
WITH judged AS (
    SELECT *, coalesce(nullif(upper(trim(trait, ' ')), ''), 'UNKNOWN') AS segment
    FROM (
        SELECT fico_score, vs4_trimerge, is_delinquent AS bad,
               unnest(['loan_purpose', 'property_type', 'occupancy_status', 'first_time_homebuyer_flag',
                       'property_state', 'high_ltv_flag', 'high_dti_flag']) AS dimension,
               unnest([loan_purpose, property_type, occupancy_status, first_time_homebuyer_flag, property_state,
                       CAST(original_ltv > 80 AS VARCHAR), CAST(original_dti > 43 AS VARCHAR)]) AS trait
        FROM cohort
    )
), placed AS (
    SELECT dimension, segment, bad,
           sum(bad) OVER (PARTITION BY dimension, segment ORDER BY fico_score)
               - sum(bad) OVER (PARTITION BY dimension, segment, fico_score) / 2 AS fico_beaten,
           sum(bad) OVER (PARTITION BY dimension, segment ORDER BY vs4_trimerge)
               - sum(bad) OVER (PARTITION BY dimension, segment, vs4_trimerge) / 2 AS vs4_beaten
    FROM judged
)
SELECT dimension, segment, count(*) AS loan_count, count(*) FILTER (bad = 1) AS delinquent_count,
       avg(fico_beaten) FILTER (bad = 0) / nullif(sum(bad), 0) AS fico_auc,
       avg(vs4_beaten) FILTER (bad = 0) / nullif(sum(bad), 0) AS vs4_auc
FROM placed
GROUP BY dimension, segment
