SELECT *, concat_ws(',',
    CASE WHEN original_dti NOT BETWEEN 0 AND 100 THEN 'chk_dti_range' END,
    CASE WHEN fico_score NOT BETWEEN 300 AND 850 THEN 'chk_fico_range' END,
    CASE WHEN original_ltv NOT BETWEEN 0 AND 100 THEN 'chk_ltv_range' END,
    CASE WHEN vs4_trimerge NOT BETWEEN 300 AND 850 THEN 'chk_vs4_range' END,
    CASE WHEN count(*) OVER (PARTITION BY loan_identifier) > 1 THEN 'primary_key' END,
    CASE WHEN acquisition_quarter IS NULL THEN 'quarter_not_null' END,
    CASE WHEN length(first_time_homebuyer_flag) > 1 OR length(acquisition_quarter) > 10
           OR length(loan_purpose) > 20 OR length(property_type) > 20 OR length(occupancy_status) > 20
         THEN 'text_length' END) AS reasons
FROM merged
