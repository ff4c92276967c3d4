-- A current row beats the delinquent rows below it, and half of those level with it.
WITH placed AS (
    SELECT score_name, is_delinquent,
           sum(is_delinquent) OVER (PARTITION BY score_name ORDER BY score)
               - sum(is_delinquent) OVER (PARTITION BY score_name, score) / 2 AS beaten
    FROM (UNPIVOT cohort ON COLUMNS('^(fico_score|vs4_.*)$') INTO NAME score_name VALUE score)
), areas AS (
    SELECT score_name, count(*) FILTER (is_delinquent = 1) AS delinquent_count,
           count(*) FILTER (is_delinquent = 0) AS current_count,
           avg(beaten) FILTER (is_delinquent = 0) / nullif(delinquent_count, 0) AS auc
    FROM (SELECT unnest(['fico_score', 'vs4_current_method', 'vs4_trimerge', 'vs4_bimerge_lowest',
                         'vs4_bimerge_median', 'vs4_bimerge_highest']) AS score_name)
    LEFT JOIN placed USING (score_name)
    GROUP BY score_name
)
SELECT *, CASE WHEN auc IS NOT NULL THEN rank() OVER (ORDER BY auc DESC NULLS LAST) END AS auc_rank FROM areas
