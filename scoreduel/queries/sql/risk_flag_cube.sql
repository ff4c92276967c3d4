SELECT grouping(high_ltv_flag, high_dti_flag, loan_purpose) AS rolled_up,
       high_ltv_flag, high_dti_flag, loan_purpose, count(*) AS loan_count,
       avg(score_difference) AS avg_score_diff,
       count(*) FILTER (abs(score_difference) > 50) AS high_divergence_count,
       coalesce(sum(original_upb), 0) AS upb_total
FROM (SELECT *, original_ltv > 80 AS high_ltv_flag, original_dti > 43 AS high_dti_flag FROM valid_loans)
GROUP BY CUBE (high_ltv_flag, high_dti_flag, loan_purpose)
HAVING count(*) > 0
