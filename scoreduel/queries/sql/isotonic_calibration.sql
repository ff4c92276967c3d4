-- The max-min formula: over the runs of values around a score, the least start of the greatest end.
WITH runs AS (
    SELECT a.score_name, b.score, b.bad, b.good,
           max((b.bad_upto - a.bad_upto + a.bad)
               / (b.bad_upto + b.good_upto - a.bad_upto - a.good_upto + a.bad + a.good))
               OVER (PARTITION BY a.score_name, a.score ORDER BY b.score DESC) AS rate
    FROM cutoff_counts a JOIN cutoff_counts b ON a.score_name = b.score_name AND a.score <= b.score
)
SELECT score_name, score AS score_value, CAST(bad + good AS BIGINT) AS loan_count,
       CAST(bad AS BIGINT) AS delinquent_count, min(rate) AS fitted_rate
FROM runs GROUP BY ALL
