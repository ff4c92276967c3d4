WITH corners AS (
    SELECT * FROM cutoff_counts WHERE all_bad > 0 AND all_good > 0
    WINDOW rising AS (PARTITION BY score_name ORDER BY score)
    QUALIFY lag(score) OVER rising IS NULL OR lead(score) OVER rising IS NULL
         OR bad <> lead(bad) OVER rising OR good <> lead(good) OVER rising
)
SELECT score_name, row_number() OVER (PARTITION BY score_name ORDER BY score) AS point_no, score AS cutoff,
       good_upto / all_good AS fpr, bad_upto / all_bad AS tpr
FROM corners
UNION ALL
SELECT DISTINCT score_name, 0, NULL, 0, 0 FROM corners
