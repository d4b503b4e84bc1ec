WITH records AS (
    SELECT file_name, line_no, regexp_replace(line_text, '\r\z', '') || ',' AS record
    FROM street_lines
    WHERE line_no <> 1
), parsed AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(record, '(("([^"]|"")*"|[^",]*),){6}')
                THEN [nullif(CASE WHEN field LIKE '"%' THEN replace(substr(field, 2, length(field) - 2), '""', '"')
                                  ELSE field END, '')
                      FOR field IN regexp_extract_all(record, '("(?:[^"]|"")*"|[^",]*),', 1)] END AS fields
    FROM records
)
SELECT file_name, line_no, CASE WHEN fields IS NULL THEN 'malformed' ELSE 'ok' END AS status,
       fields[1] AS crime_id, fields[2] AS crime_month, fields[3] AS lsoa_code,
       fields[4] AS crime_type, fields[5] AS last_outcome, fields[6] AS context_note
FROM parsed
