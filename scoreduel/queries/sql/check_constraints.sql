SELECT rule_name, (SELECT count(*) FROM merged) AS checked_rows, count(loan_identifier) AS violations,
       count(loan_identifier) = 0 AS passed
FROM (SELECT unnest(['chk_fico_range', 'chk_vs4_range', 'chk_ltv_range', 'chk_dti_range', 'text_length',
                     'quarter_not_null', 'primary_key']) AS rule_name)
LEFT JOIN (SELECT loan_identifier, unnest(string_split(reasons, ',')) AS rule_name FROM rule_breaks)
    USING (rule_name)
GROUP BY rule_name
