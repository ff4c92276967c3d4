SELECT 'tape' AS stage, count(*) AS row_count, (SELECT count(*) FROM tape_layout) AS column_count
FROM tape_records
UNION ALL
SELECT 'scores', count(*), 7 FROM score_records
UNION ALL
SELECT 'merged', count(*), (SELECT count(*) + 6 FROM tape_layout)
FROM tape_records JOIN score_records USING (loan_identifier)
