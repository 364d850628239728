-- The fields of every data line; null unless the line is a record of 14 fields.
SELECT line_id, file_name,
    CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",\r\n]*)){14}') THEN [
        if(starts_with(raw, '"'), replace(substr(raw, 2, length(raw) - 2), '""', '"'), raw)
        FOR raw IN regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^",\r\n]*)', 1)
    ] END AS fields
FROM campaign_csv_lines
WHERE line_text <> '' AND NOT starts_with(line_text, 'ID,')
