SELECT loan_identifier, count(months) AS known_periods, count(*) FILTER (months > 0) AS delinquent_periods,
       min(reporting_period) FILTER (months > 0) AS first_delinquent_period, max(months) AS worst_status,
       CAST(arg_max(months, reporting_period) FILTER (months IS NOT NULL) > 0 AS INT) AS is_delinquent
FROM standing_reports GROUP BY loan_identifier
