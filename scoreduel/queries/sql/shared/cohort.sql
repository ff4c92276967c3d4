SELECT *, TRY_CAST(trim(delinquency_status, ' ') AS INT) AS months, CAST(months > 0 AS INT) AS is_delinquent
FROM merged
WHERE fico_score IS NOT NULL AND vs4_trimerge IS NOT NULL
  AND regexp_full_match(trim(delinquency_status, ' '), '-?[0-9]{1,9}')
