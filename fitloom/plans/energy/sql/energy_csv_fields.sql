-- The trimmed fields of every data line; null unless the line is a record of 29 fields.
SELECT line_id, file_name,
    CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",\r\n]*)){29}') THEN [
        trim(if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw), ' ')
        FOR raw IN regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^",\r\n]*)', 1)
    ] END AS fields
FROM energy_csv_lines
WHERE line_text <> '' AND NOT starts_with(line_text, 'date,')
