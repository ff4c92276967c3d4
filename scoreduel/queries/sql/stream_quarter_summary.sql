SELECT acquisition_quarter, count(*) AS loan_count, avg(fico_score) AS avg_fico, avg(vs4_trimerge) AS avg_vs4,
       avg(vs4_trimerge - fico_score) AS avg_score_diff,
       stddev_samp(vs4_trimerge - fico_score) AS stddev_score_diff,
       quantile_cont(vs4_trimerge - fico_score, 0.5) AS median_score_diff,
       nullif(corr(fico_score, vs4_trimerge), 'NaN') AS fico_vs4_correlation
FROM merged
WHERE acquisition_quarter IS NOT NULL AND fico_score BETWEEN 300 AND 850 AND vs4_trimerge BETWEEN 300 AND 850
GROUP BY acquisition_quarter
