SELECT score_name, population, count(score) AS value_count, min(score) AS min_score, max(score) AS max_score,
       avg(score) AS mean_score, stddev_samp(score) AS stddev_score
FROM (
    SELECT *, unnest(['all', 'current', 'delinquent']) AS population
    FROM (SELECT unnest(['fico_score', 'vs4_current_method', 'vs4_trimerge', 'vs4_bimerge_lowest',
                         'vs4_bimerge_median', 'vs4_bimerge_highest']) AS score_name)
)
LEFT JOIN (
    SELECT score_name, score, unnest(['all', if(is_delinquent = 1, 'delinquent', 'current')]) AS population
    FROM (UNPIVOT cohort ON COLUMNS('^(fico_score|vs4_.*)$') INTO NAME score_name VALUE score)
) USING (score_name, population)
GROUP BY score_name, population
