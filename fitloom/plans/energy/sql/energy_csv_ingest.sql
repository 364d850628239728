-- uses: energy_csv_fields
WITH checked AS (
    SELECT *, CASE
        WHEN fields IS NULL THEN 'bad_shape'
        WHEN fields[1] <> '' AND (starts_with(fields[1], '0000') OR fields[1] IS DISTINCT FROM
            strftime(try_strptime(fields[1], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S'))
            THEN 'bad_value'
        WHEN list_bool_and([
            f = '' OR regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND coalesce(isfinite(try_cast(f AS DOUBLE)), false)
            FOR f IN fields[2:]
        ]) THEN 'ok'
        ELSE 'bad_value' END AS status
    FROM energy_csv_fields
),
typed AS (
    SELECT line_id, file_name, status,
        if(status = 'ok', try_cast(fields[1] AS TIMESTAMP), NULL) AS date_time,
        if(status = 'ok', [try_cast(f AS DOUBLE) FOR f IN fields], NULL) AS v
    FROM checked
)
SELECT line_id, file_name, status, date_time,
    v[2] AS appliances, v[3] AS lights, v[4] AS t1, v[5] AS rh_1, v[6] AS t2, v[7] AS rh_2,
    v[8] AS t3, v[9] AS rh_3, v[10] AS t4, v[11] AS rh_4, v[12] AS t5, v[13] AS rh_5,
    v[14] AS t6, v[15] AS rh_6, v[16] AS t7, v[17] AS rh_7, v[18] AS t8, v[19] AS rh_8,
    v[20] AS t9, v[21] AS rh_9, v[22] AS t_out, v[23] AS press_mm_hg, v[24] AS rh_out,
    v[25] AS windspeed, v[26] AS visibility, v[27] AS tdewpoint, v[28] AS rv1, v[29] AS rv2
FROM typed
