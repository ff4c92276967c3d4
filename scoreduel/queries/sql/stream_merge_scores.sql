SELECT loan_identifier, acquisition_quarter, fico_score, vs4_trimerge, delinquency_status,
       vs4_trimerge - fico_score AS score_difference,
       ['Low', 'Medium', 'High'][1 + CAST(abs(score_difference) > 25 AS INT)
                                   + CAST(abs(score_difference) > 50 AS INT)] || ' Divergence'
           AS divergence_category
FROM merged
