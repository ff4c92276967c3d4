SELECT acquisition_quarter, count(*) AS loan_count, avg(score_difference) AS avg_score_diff,
       quantile_cont(score_difference, 0.5) AS median_score_diff,
       (acquisition_quarter IN (
           SELECT acquisition_quarter FROM newest_updates
           UNION
           SELECT acquisition_quarter FROM loan_scores SEMI JOIN newest_updates USING (loan_identifier)
       )) IS TRUE AS refreshed
FROM rescored_loans GROUP BY acquisition_quarter
