SELECT CAST(make_timestamp(epoch_us(reported_at)) AS DATE) AS report_day, count(*) AS row_count,
       count(*) FILTER (loan_identifier IS NULL) AS null_ids,
       count(*) FILTER (fico_score NOT BETWEEN 300 AND 850) AS fico_violations,
       count(*) FILTER (original_ltv NOT BETWEEN 0 AND 100) AS ltv_violations,
       count(*) FILTER (original_dti NOT BETWEEN 0 AND 100) AS dti_violations,
       count(*) FILTER (regexp_full_match(trim(delinquency_status, ' '), '-?[0-9]{1,9}') IS NOT TRUE)
           AS unknown_statuses
FROM loan_tape WHERE reported_at IS NOT NULL
GROUP BY report_day
