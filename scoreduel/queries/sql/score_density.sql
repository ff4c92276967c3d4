SELECT fico_score, vs4_trimerge, count(*) AS loan_count, count(*) FILTER (is_delinquent = 1) AS delinquent_count
FROM cohort GROUP BY fico_score, vs4_trimerge
