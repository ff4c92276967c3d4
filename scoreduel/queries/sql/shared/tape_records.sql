SELECT file_name, width <> (SELECT count(*) FROM tape_layout) AS misshapen,
       TRY_CAST(f['loan_identifier'].whole AS BIGINT) AS loan_identifier,
       TRY_CAST(f['pool_id'].whole AS BIGINT) AS pool_id,
       CASE WHEN regexp_full_match(f['reporting_period'].text, '[0-9]{6}')
            THEN CAST(try_strptime(f['reporting_period'].text, '%m%Y') AS DATE) END AS reporting_period,
       f['seller_name'].text AS seller_name,
       TRY_CAST(f['original_interest_rate'].number AS DECIMAL(6, 3)) AS original_interest_rate,
       TRY_CAST(f['original_upb'].number AS DECIMAL(12, 2)) AS original_upb,
       TRY_CAST(f['original_ltv'].number AS DECIMAL(5, 2)) AS original_ltv,
       TRY_CAST(f['original_dti'].number AS DECIMAL(5, 2)) AS original_dti,
       TRY_CAST(f['fico_score'].whole AS INT) AS fico_score,
       f['loan_purpose'].text AS loan_purpose,
       TRY_CAST(f['number_of_units'].whole AS INT) AS number_of_units,
       f['postal_prefix'].text AS postal_prefix,
       f['delinquency_status'].text AS delinquency_status
FROM (
    SELECT file_name, width,
           map_from_entries(list((column_name, struct_pack(text, whole, number)))) AS f
    FROM named_fields WHERE found_in = 'tape' AND column_name IS NOT NULL
    GROUP BY file_name, line_no, width
)
