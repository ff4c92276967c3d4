SELECT CAST(loan_identifier AS VARCHAR) AS loan_identifier, fico_score, vs4_trimerge, score_difference,
       ['Low', 'Medium', 'High'][1 + CAST(abs(score_difference) > 25 AS INT)
                                   + CAST(abs(score_difference) > 50 AS INT)] || ' Divergence'
           AS divergence_category,
       original_ltv, original_dti, loan_purpose
FROM valid_loans WHERE fico_score IS NOT NULL AND vs4_trimerge IS NOT NULL
