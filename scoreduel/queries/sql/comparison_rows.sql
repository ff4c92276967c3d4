-- The comparison table without its two load-time columns.
SELECT CAST(loan_identifier AS VARCHAR) AS loan_identifier, acquisition_quarter, vs4_current_method,
       vs4_trimerge, vs4_bimerge_lowest, vs4_bimerge_median, vs4_bimerge_highest, fico_score, original_ltv,
       original_dti, original_upb, original_interest_rate, loan_purpose, property_type, number_of_units,
       occupancy_status, first_time_homebuyer_flag, score_difference,
       (2000 * vs4_trimerge + fico_score) // (2 * fico_score) * 0.001 AS score_ratio,
       abs(score_difference) AS score_abs_diff, original_ltv > 80 AS high_ltv_flag,
       original_dti > 43 AS high_dti_flag
FROM valid_loans
