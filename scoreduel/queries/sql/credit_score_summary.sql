SELECT acquisition_quarter, count(*) AS loan_count, avg(fico_score) AS avg_fico, avg(vs4_trimerge) AS avg_vs4,
       avg(score_difference) AS avg_score_diff, stddev_samp(score_difference) AS stddev_score_diff,
       quantile_cont(score_difference, 0.25) AS p25_score_diff,
       quantile_cont(score_difference, 0.5) AS median_score_diff,
       quantile_cont(score_difference, 0.75) AS p75_score_diff,
       nullif(corr(fico_score, vs4_trimerge), 'NaN') AS fico_vs4_correlation
FROM valid_loans GROUP BY acquisition_quarter ORDER BY acquisition_quarter
