SELECT *, version_count > 1 AS conflicting
FROM (
    SELECT 'tape' AS found_in, loan_identifier, count(*) AS row_count, count(DISTINCT t) AS version_count
    FROM (SELECT * EXCLUDE (reported_at) FROM loan_tape) t GROUP BY loan_identifier
    UNION ALL
    SELECT 'scores', loan_identifier, count(*), count(DISTINCT s)
    FROM (SELECT * EXCLUDE (scored_at) FROM loan_scores) s GROUP BY loan_identifier
)
WHERE row_count > 1 OR loan_identifier IS NULL
