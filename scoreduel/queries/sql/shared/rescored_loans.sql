-- The valid loans once each loan's newest update has replaced its score rows.
SELECT *, vs4_trimerge - fico_score AS score_difference
FROM (
    SELECT *
    FROM loan_tape JOIN (
        SELECT * FROM loan_scores ANTI JOIN newest_updates USING (loan_identifier)
        UNION ALL BY NAME
        SELECT * FROM newest_updates
    ) USING (loan_identifier)
    QUALIFY count(*) OVER (PARTITION BY loan_identifier) = 1
)
WHERE length(acquisition_quarter) <= 10
  AND (fico_score BETWEEN 300 AND 850 AND vs4_trimerge BETWEEN 300 AND 850
       AND original_ltv BETWEEN 0 AND 100 AND original_dti BETWEEN 0 AND 100
       AND length(first_time_homebuyer_flag) <= 1 AND length(loan_purpose) <= 20
       AND length(property_type) <= 20 AND length(occupancy_status) <= 20) IS NOT FALSE
