WITH features AS (
    SELECT is_delinquent, CAST(COLUMNS('^(fico_score|vs4_.*|original_.*)$') AS DOUBLE) FROM cohort
), placed AS (
    SELECT feature, is_delinquent,
           sum(is_delinquent) OVER (PARTITION BY feature ORDER BY reading)
               - sum(is_delinquent) OVER (PARTITION BY feature, reading) / 2 AS beaten
    FROM (UNPIVOT features ON COLUMNS(* EXCLUDE (is_delinquent)) INTO NAME feature VALUE reading)
)
SELECT feature, count(is_delinquent) AS value_count, count(*) FILTER (is_delinquent = 1) AS delinquent_count,
       avg(beaten) FILTER (is_delinquent = 0) / nullif(delinquent_count, 0) AS auc
FROM (SELECT unnest(['fico_score', 'vs4_current_method', 'vs4_trimerge', 'vs4_bimerge_lowest',
                     'vs4_bimerge_median', 'vs4_bimerge_highest', 'original_ltv', 'original_dti',
                     'original_upb', 'original_interest_rate']) AS feature)
LEFT JOIN placed USING (feature)
GROUP BY feature
