WITH dated AS (
    SELECT acquisition_quarter, score_difference AS gap,
           4 * TRY_CAST(acquisition_quarter[:4] AS INT) + TRY_CAST(acquisition_quarter[6] AS INT) AS number
    FROM valid_loans
    WHERE score_difference IS NOT NULL AND regexp_full_match(acquisition_quarter, '[0-9]{4}Q[1-4]')
)
SELECT q.acquisition_quarter, count(*) FILTER (d.number = q.number) AS loan_count,
       avg(gap) FILTER (d.number = q.number) AS avg_score_diff,
       count(*) FILTER (d.number > q.number - 4) AS trailing_count,
       avg(gap) FILTER (d.number > q.number - 4) AS trailing_avg_diff,
       avg(CAST(abs(gap) > 50 AS INT)) FILTER (d.number > q.number - 4) AS trailing_high_share,
       avg(gap) FILTER (d.number = q.number - 4) AS year_ago_avg_diff
FROM (SELECT DISTINCT acquisition_quarter, number FROM dated) q
JOIN dated d ON d.number BETWEEN q.number - 4 AND q.number
GROUP BY q.acquisition_quarter
