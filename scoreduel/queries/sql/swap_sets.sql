WITH policies AS (
    SELECT approval_percent, max(score) FILTER (score_name = 'fico_score') AS fico_cutoff,
           max(score) FILTER (score_name = 'vs4_trimerge') AS vs4_cutoff
    FROM (
        SELECT score_name, score, unnest([70, 80, 90, 95]) AS approval_percent,
               count(*) OVER (PARTITION BY score_name ORDER BY score DESC) AS approved,
               count(*) OVER (PARTITION BY score_name) AS applicants
        FROM by_score
    )
    WHERE 100 * approved >= approval_percent * applicants
    GROUP BY approval_percent
)
SELECT approval_percent,
       CASE WHEN fico_score >= fico_cutoff THEN if(vs4_trimerge >= vs4_cutoff, 'both', 'fico_only')
            ELSE if(vs4_trimerge >= vs4_cutoff, 'vs4_only', 'neither') END AS approved_by,
       fico_cutoff, vs4_cutoff, count(*) AS loan_count, count(*) FILTER (is_delinquent = 1) AS delinquent_count,
       avg(is_delinquent) AS delinquency_rate
FROM (SELECT *, unnest([70, 80, 90, 95]) AS approval_percent FROM cohort) JOIN policies USING (approval_percent)
GROUP BY ALL
