SELECT *, CASE WHEN regexp_full_match(trim(delinquency_status, ' '), '-?[0-9]{1,9}')
               THEN CAST(trim(delinquency_status, ' ') AS INT) END AS months
FROM status_reports
WHERE loan_identifier IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY loan_identifier, reporting_period ORDER BY reported_at DESC, report_id DESC) = 1
