SELECT fico_band, vs4_band, count(is_delinquent) AS loan_count,
       count(*) FILTER (is_delinquent = 1) AS delinquent_count, avg(is_delinquent) AS delinquency_rate,
       loan_count / nullif(sum(loan_count) OVER (PARTITION BY fico_band), 0) AS migration_share
FROM (SELECT range // 6 AS fico_band, range % 6 AS vs4_band FROM range(36))
LEFT JOIN (
    SELECT is_delinquent, least(greatest((fico_score - 580) // 40, 0), 5) AS fico_band,
           least(greatest((vs4_trimerge - 580) // 40, 0), 5) AS vs4_band
    FROM cohort
) USING (fico_band, vs4_band)
GROUP BY fico_band, vs4_band
