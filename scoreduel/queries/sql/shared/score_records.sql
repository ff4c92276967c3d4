SELECT file_name,
       TRY_CAST(max(whole) FILTER (column_name = 'loan_identifier') AS BIGINT) AS loan_identifier,
       max(text) FILTER (column_name = 'acquisition_quarter') AS acquisition_quarter,
       TRY_CAST(max(whole) FILTER (column_name = 'vs4_current_method') AS INT) AS vs4_current_method,
       TRY_CAST(max(whole) FILTER (column_name = 'vs4_trimerge') AS INT) AS vs4_trimerge,
       TRY_CAST(max(whole) FILTER (column_name = 'vs4_bimerge_lowest') AS INT) AS vs4_bimerge_lowest,
       TRY_CAST(max(whole) FILTER (column_name = 'vs4_bimerge_median') AS INT) AS vs4_bimerge_median,
       TRY_CAST(max(whole) FILTER (column_name = 'vs4_bimerge_highest') AS INT) AS vs4_bimerge_highest
FROM named_fields WHERE found_in = 'scores'
GROUP BY file_name, line_no
