WITH placements AS (
    SELECT score_name, score, 1 AS is_delinquent, (all_good - good_upto + good / 2) / nullif(all_good, 0) AS place
    FROM cutoff_counts
    UNION ALL
    SELECT score_name, score, 0, (bad_upto - bad / 2) / nullif(all_bad, 0) FROM cutoff_counts
), placed AS (
    SELECT c.is_delinquent = 1 AS is_bad, f.place AS fico, v.place AS vs4
    FROM cohort c
    JOIN placements f ON f.score_name = 'fico_score' AND f.score = fico_score AND f.is_delinquent = c.is_delinquent
    JOIN placements v ON v.score_name = 'vs4_trimerge' AND v.score = vs4_trimerge
                     AND v.is_delinquent = c.is_delinquent
)
SELECT count(*) FILTER (is_bad) AS delinquent_count, count(*) FILTER (NOT is_bad) AS current_count,
       avg(fico) FILTER (is_bad) AS fico_auc, avg(vs4) FILTER (is_bad) AS vs4_auc,
       sqrt(var_samp(vs4 - fico) FILTER (is_bad) / delinquent_count
            + var_samp(vs4 - fico) FILTER (NOT is_bad) / current_count) AS std_error,
       (vs4_auc - fico_auc) / nullif(std_error, 0) AS z_value
FROM placed
