SELECT score_name, decile, min(score) AS min_score, max(score) AS max_score, count(*) AS loan_count,
       count(*) FILTER (is_delinquent = 1) AS delinquent_count,
       avg(is_delinquent) / (SELECT nullif(avg(is_delinquent), 0) FROM cohort) AS lift,
       sum(sum(is_delinquent)) OVER (PARTITION BY score_name ORDER BY decile)
           / (SELECT nullif(sum(is_delinquent), 0) FROM cohort) AS cumulative_capture
FROM (
    SELECT *, 1 + 10 * (rank() OVER (PARTITION BY score_name ORDER BY score) - 1)
                  // count(*) OVER (PARTITION BY score_name) AS decile
    FROM by_score
)
GROUP BY score_name, decile
