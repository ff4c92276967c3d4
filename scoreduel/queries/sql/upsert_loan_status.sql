SELECT loan_identifier, reporting_period, delinquency_status, origin
FROM (
    SELECT *, 'tape' AS origin FROM loan_tape UNION ALL BY NAME SELECT *, 'report' AS origin FROM status_reports
)
WHERE loan_identifier IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY loan_identifier
    ORDER BY reporting_period DESC NULLS LAST, origin, reported_at DESC NULLS LAST, report_id DESC,
             delinquency_status DESC NULLS LAST) = 1
