SELECT file_name, field_position, field_name, count(value) AS value_count,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN count(TRY_CAST(whole AS INT)) = count(value) THEN 'int'
            WHEN count(TRY_CAST(whole AS BIGINT)) = count(value) THEN 'bigint'
            WHEN count(number) = count(value) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM (SELECT *, nullif(trim(text, ' '), '') AS value FROM named_fields WHERE found_in = 'tape')
ANTI JOIN (SELECT file_name, line_text FROM tape_lines WHERE line_no = 1) USING (file_name, line_text)
LEFT JOIN tape_layout USING (field_position)
GROUP BY file_name, field_position, field_name
