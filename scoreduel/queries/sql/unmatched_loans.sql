SELECT 'tape' AS found_in, loan_identifier, count(*) AS row_count
FROM loan_tape ANTI JOIN loan_scores USING (loan_identifier) GROUP BY loan_identifier
UNION ALL
SELECT 'scores', loan_identifier, count(*)
FROM loan_scores ANTI JOIN loan_tape USING (loan_identifier) GROUP BY loan_identifier
