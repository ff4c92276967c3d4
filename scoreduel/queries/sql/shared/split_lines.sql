-- One row per field of every non-blank line of both kinds of file.
SELECT found_in, file_name, line_no, line_text, len(pieces) AS width,
       generate_subscripts(pieces, 1) AS field_position, nullif(replace(unnest(pieces), '"', ''), '') AS text
FROM (
    SELECT *, regexp_extract_all('|' || line_text, '\|((?:[^|"]|"[^"]*"?)*)', 1) AS pieces
    FROM (SELECT 'tape' AS found_in, * FROM tape_lines UNION ALL SELECT 'scores', * FROM score_lines)
    WHERE trim(line_text, ' ') <> ''
)
