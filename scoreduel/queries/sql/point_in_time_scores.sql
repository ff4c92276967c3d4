SELECT report.loan_identifier, reporting_period, CAST(months > 0 AS INT) AS is_delinquent, origin, known_at, vs4_trimerge
FROM standing_reports AS report
LEFT JOIN (
    SELECT loan_identifier, 'initial' AS origin, scored_at AS known_at, NULL AS update_id, vs4_trimerge FROM loan_scores
    UNION ALL
    SELECT loan_identifier, 'update', issued_at, update_id, vs4_trimerge FROM score_updates
) AS score ON score.loan_identifier = report.loan_identifier AND epoch_us(known_at) < epoch_us(reporting_period)
QUALIFY row_number() OVER (
    PARTITION BY report.loan_identifier, reporting_period
    ORDER BY known_at DESC, origin = 'update' DESC, update_id DESC NULLS LAST, vs4_trimerge DESC NULLS LAST) = 1
