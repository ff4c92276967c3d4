WITH names AS (
    SELECT unnest(['fico_score', 'vs4_current_method', 'vs4_trimerge', 'vs4_bimerge_lowest',
                   'vs4_bimerge_median', 'vs4_bimerge_highest']) AS name
), readings AS MATERIALIZED (
    SELECT row_no, name, score
    FROM (UNPIVOT (SELECT *, row_number() OVER () AS row_no FROM merged)
          ON COLUMNS('^(fico_score|vs4_.*)$') INTO NAME name VALUE score)
    WHERE score BETWEEN 300 AND 850
)
SELECT score_a, score_b, count(a) AS pair_count, avg(b - a) AS mean_gap, avg(abs(b - a)) AS mean_abs_gap,
       count(*) FILTER (abs(b - a) > 50) AS high_divergence_count, nullif(corr(a, b), 'NaN') AS correlation
FROM (SELECT x.name AS score_a, y.name AS score_b FROM names x JOIN names y ON x.name < y.name)
LEFT JOIN (
    SELECT x.name AS score_a, y.name AS score_b, x.score AS a, y.score AS b
    FROM readings x JOIN readings y USING (row_no)
) USING (score_a, score_b)
GROUP BY score_a, score_b
