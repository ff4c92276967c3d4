-- A good row beats the bad rows of its group that score lower, and half of those level with it.
WITH judged AS (
    SELECT *, CAST(months >= min_months AS INT) AS bad
    FROM (SELECT *, unnest([1, 2, 3, 6]) AS min_months FROM cohort)
), placed AS (
    SELECT min_months, bad,
           sum(bad) OVER (PARTITION BY min_months ORDER BY fico_score)
               - sum(bad) OVER (PARTITION BY min_months, fico_score) / 2 AS fico_beaten,
           sum(bad) OVER (PARTITION BY min_months ORDER BY vs4_trimerge)
               - sum(bad) OVER (PARTITION BY min_months, vs4_trimerge) / 2 AS vs4_beaten
    FROM judged
)
SELECT min_months, count(*) FILTER (bad = 1) AS bad_count, count(*) FILTER (bad = 0) AS good_count,
       avg(fico_beaten) FILTER (bad = 0) / nullif(sum(bad), 0) AS fico_auc,
       avg(vs4_beaten) FILTER (bad = 0) / nullif(sum(bad), 0) AS vs4_auc
FROM (SELECT unnest([1, 2, 3, 6]) AS min_months) LEFT JOIN placed USING (min_months)
GROUP BY min_months
