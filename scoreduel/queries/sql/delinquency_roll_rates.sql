WITH depths AS (
    SELECT loan_identifier, reporting_period, least(greatest(months, 0), 3) AS depth
    FROM standing_reports WHERE months IS NOT NULL
)
SELECT a.reporting_period, a.depth AS from_months, b.depth AS to_months, count(*) AS loan_count,
       count(*) / sum(count(*)) OVER (PARTITION BY a.reporting_period, a.depth) AS roll_rate
FROM depths a
JOIN depths b
    ON a.loan_identifier = b.loan_identifier AND b.reporting_period = a.reporting_period + INTERVAL 1 MONTH
GROUP BY a.reporting_period, a.depth, b.depth
