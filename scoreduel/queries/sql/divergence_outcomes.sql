SELECT if(abs(gap) > 50, 'High', if(abs(gap) > 25, 'Medium', 'Low')) || ' Divergence' AS divergence_category,
       if(gap > 0, 'vs4', if(gap < 0, 'fico', 'equal')) AS higher_score,
       count(*) AS loan_count, count(*) FILTER (is_delinquent = 1) AS delinquent_count,
       sum(fico_rate) AS fico_expected, sum(vs4_rate) AS vs4_expected
FROM (
    SELECT is_delinquent, CAST(vs4_trimerge AS BIGINT) - fico_score AS gap,
           avg(is_delinquent) OVER (PARTITION BY fico_score) AS fico_rate,
           avg(is_delinquent) OVER (PARTITION BY vs4_trimerge) AS vs4_rate
    FROM cohort
)
GROUP BY ALL
