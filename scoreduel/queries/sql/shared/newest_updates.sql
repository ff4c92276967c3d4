SELECT * FROM score_updates
WHERE loan_identifier IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY loan_identifier ORDER BY issued_at DESC, update_id DESC) = 1
