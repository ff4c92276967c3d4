SELECT loan_identifier, pool_id, reporting_period, reported_at, original_upb, fico_score, delinquency_status,
       scored_at, acquisition_quarter, vs4_trimerge, tape_rows, score_rows
FROM (
    SELECT *, count(*) OVER (PARTITION BY loan_identifier) AS tape_rows
    FROM loan_tape
    QUALIFY row_number() OVER (
        PARTITION BY loan_identifier
        ORDER BY reporting_period DESC NULLS LAST, reported_at DESC NULLS LAST, delinquency_status DESC NULLS LAST,
                 fico_score DESC NULLS LAST, original_upb DESC NULLS LAST, pool_id DESC NULLS LAST) = 1
)
JOIN (
    SELECT *, count(*) OVER (PARTITION BY loan_identifier) AS score_rows
    FROM loan_scores
    QUALIFY row_number() OVER (
        PARTITION BY loan_identifier
        ORDER BY scored_at DESC NULLS LAST, vs4_trimerge DESC NULLS LAST, acquisition_quarter DESC NULLS LAST) = 1
) USING (loan_identifier)
