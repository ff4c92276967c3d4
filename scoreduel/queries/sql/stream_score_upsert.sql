SELECT loan_identifier, update_id, issued_at, acquisition_quarter, vs4_current_method, vs4_trimerge, update_count
FROM newest_updates
JOIN (SELECT loan_identifier, count(DISTINCT update_id) AS update_count FROM score_updates GROUP BY ALL)
    USING (loan_identifier)
