SELECT CASE WHEN has_fico AND has_vs4 THEN 'both' WHEN has_fico THEN 'fico_only'
            WHEN has_vs4 THEN 'vs4_only' ELSE 'neither' END AS score_cover,
       count(*) AS loan_count, count(*) / (SELECT count(*) FROM loan_tape) AS tape_share,
       count(months) AS known_count, count(*) FILTER (months > 0) AS delinquent_count,
       avg(CAST(months > 0 AS INT)) AS delinquency_rate
FROM (
    SELECT fico_score IS NOT NULL AS has_fico,
           EXISTS (FROM loan_scores s
                   WHERE s.loan_identifier = t.loan_identifier AND s.vs4_trimerge IS NOT NULL) AS has_vs4,
           CASE WHEN regexp_full_match(trim(delinquency_status, ' '), '-?[0-9]{1,9}')
                THEN CAST(trim(delinquency_status, ' ') AS INT) END AS months
    FROM loan_tape t
)
GROUP BY score_cover
