SELECT CAST(loan_identifier AS VARCHAR) AS loan_identifier,
       CASE WHEN b.loan_identifier IS NULL THEN 'inserted'
            WHEN a.loan_identifier IS NULL THEN 'deleted'
            WHEN (b.acquisition_quarter, b.vs4_current_method, b.vs4_trimerge, b.vs4_bimerge_lowest,
                  b.vs4_bimerge_median, b.vs4_bimerge_highest) IS DISTINCT FROM
                 (a.acquisition_quarter, a.vs4_current_method, a.vs4_trimerge, a.vs4_bimerge_lowest,
                  a.vs4_bimerge_median, a.vs4_bimerge_highest) THEN 'updated'
            ELSE 'unchanged' END AS change_type,
       a.acquisition_quarter, a.vs4_trimerge, a.score_difference
FROM valid_loans b FULL JOIN rescored_loans a USING (loan_identifier)
