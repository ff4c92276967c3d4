SELECT count(*) AS samples, avg(fico_score) AS fico_mean, stddev_samp(fico_score) AS fico_stddev,
       avg(vs4_trimerge) AS vs4_mean, stddev_samp(vs4_trimerge) AS vs4_stddev,
       nullif(corr(fico_score, vs4_trimerge), 'NaN') AS correlation
FROM cohort
