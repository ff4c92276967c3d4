WITH followed AS (
    SELECT score_name, least(greatest((score - 580) // 40, 0), 5) AS band, first_arrears,
           coalesce(first_arrears, last_known) AS last_month
    FROM by_score
    JOIN (
        SELECT loan_identifier, min(reporting_period) FILTER (months > 0) AS first_arrears,
               max(reporting_period) AS last_known
        FROM standing_reports WHERE months IS NOT NULL GROUP BY loan_identifier
    ) USING (loan_identifier)
    WHERE is_delinquent = 0
), steps AS (
    SELECT score_name, band, reporting_period, count(*) AS at_risk,
           count(*) FILTER (first_arrears = reporting_period) AS new_arrears
    FROM (SELECT DISTINCT score_name, band, last_month AS reporting_period FROM followed)
    JOIN followed USING (score_name, band)
    WHERE last_month >= reporting_period
    GROUP BY ALL
)
SELECT *, product(1 - new_arrears / at_risk)
              OVER (PARTITION BY score_name, band ORDER BY reporting_period) AS survival
FROM steps
