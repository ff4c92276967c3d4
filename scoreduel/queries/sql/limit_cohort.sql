SELECT loan_identifier, fico_score, vs4_trimerge, is_delinquent FROM cohort ORDER BY ALL LIMIT 100000
