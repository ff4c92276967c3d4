-- The fields of the records with their names, and their text again where it is an integer or a decimal.
SELECT f.*, coalesce(layout.column_name, header.column_name) AS column_name,
       nullif(regexp_extract(f.text, '^ *(-?[0-9]+) *$', 1), '') AS whole,
       nullif(regexp_extract(f.text, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1), '') AS number
FROM split_lines f
LEFT JOIN (SELECT 'tape' AS found_in, * FROM tape_layout) layout USING (found_in, field_position)
LEFT JOIN (
    SELECT found_in, file_name, text AS column_name, min(field_position) AS field_position
    FROM split_lines WHERE found_in = 'scores' AND line_no = 1 GROUP BY ALL
) header USING (found_in, file_name, field_position)
WHERE f.line_no > 1
