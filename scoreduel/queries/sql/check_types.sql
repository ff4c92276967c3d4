SELECT found_in, column_name, count(text) AS value_count,
       count(text) FILTER (CASE kind
           WHEN 'text' THEN length(text) > max_length
           WHEN 'int' THEN TRY_CAST(whole AS INT) IS NULL
           WHEN 'ratio' THEN TRY_CAST(number AS DECIMAL(5, 2)) IS NULL
           WHEN 'money' THEN TRY_CAST(number AS DECIMAL(12, 2)) IS NULL
           WHEN 'rate' THEN TRY_CAST(number AS DECIMAL(6, 3)) IS NULL END) AS violations
FROM (VALUES
    ('tape', 'loan_identifier', 'text', 50), ('tape', 'first_time_homebuyer_flag', 'text', 1),
    ('tape', 'loan_purpose', 'text', 20), ('tape', 'property_type', 'text', 20),
    ('tape', 'occupancy_status', 'text', 20),
    ('tape', 'fico_score', 'int', NULL), ('tape', 'number_of_units', 'int', NULL),
    ('tape', 'original_ltv', 'ratio', NULL), ('tape', 'original_dti', 'ratio', NULL),
    ('tape', 'original_upb', 'money', NULL), ('tape', 'original_interest_rate', 'rate', NULL),
    ('scores', 'loan_identifier', 'text', 50), ('scores', 'acquisition_quarter', 'text', 10),
    ('scores', 'vs4_current_method', 'int', NULL), ('scores', 'vs4_trimerge', 'int', NULL),
    ('scores', 'vs4_bimerge_lowest', 'int', NULL), ('scores', 'vs4_bimerge_median', 'int', NULL),
    ('scores', 'vs4_bimerge_highest', 'int', NULL)
) rules(found_in, column_name, kind, max_length)
LEFT JOIN named_fields USING (found_in, column_name)
GROUP BY found_in, column_name
