-- Each class's rows at a score value, up to it, and in all.
SELECT score_name, score, sum(is_delinquent) AS bad, sum(1 - is_delinquent) AS good,
       sum(sum(is_delinquent)) OVER upto AS bad_upto, sum(sum(1 - is_delinquent)) OVER upto AS good_upto,
       sum(sum(is_delinquent)) OVER whole AS all_bad, sum(sum(1 - is_delinquent)) OVER whole AS all_good
FROM by_score
GROUP BY score_name, score
WINDOW upto AS (PARTITION BY score_name ORDER BY score), whole AS (PARTITION BY score_name)
