WITH kept AS (
    SELECT * FROM merged WHERE fico_score BETWEEN 300 AND 850 AND vs4_trimerge BETWEEN 300 AND 850
)
SELECT fico_score, loan_count, mean_vs4, k / (SELECT count(*) FROM kept) AS cumulative_share, equivalent_vs4
FROM (
    SELECT fico_score, count(*) AS loan_count, avg(vs4_trimerge) AS mean_vs4,
           sum(count(*)) OVER (ORDER BY fico_score) AS k
    FROM kept GROUP BY fico_score
)
JOIN (SELECT vs4_trimerge AS equivalent_vs4, row_number() OVER (ORDER BY vs4_trimerge) AS k FROM kept) USING (k)
