WITH bins AS (
    SELECT score_name, CAST(floor(score / 20) * 20 AS INT) AS bin_low,
           count(*) FILTER (is_delinquent = 0) AS current_count,
           count(*) FILTER (is_delinquent = 1) AS delinquent_count
    FROM by_score GROUP BY ALL
), shares AS (
    SELECT *, (current_count + 0.5) / (sum(current_count) OVER s + count(*) OVER s / 2) AS good_share,
           (delinquent_count + 0.5) / (sum(delinquent_count) OVER s + count(*) OVER s / 2) AS bad_share
    FROM bins WINDOW s AS (PARTITION BY score_name)
)
SELECT score_name, bin_low, current_count, delinquent_count, ln(good_share / bad_share) AS woe,
       sum((good_share - bad_share) * woe) OVER (PARTITION BY score_name) AS information_value
FROM shares
