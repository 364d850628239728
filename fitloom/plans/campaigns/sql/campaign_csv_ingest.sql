-- uses: campaign_csv_fields
WITH trimmed AS (SELECT *, [trim(f, ' ') FOR f IN fields] AS t FROM campaign_csv_fields),
checked AS (
    SELECT *, CASE
        WHEN fields IS NULL THEN 'bad_shape'
        WHEN t[1] <> '' AND list_bool_and([
            f = '' OR regexp_full_match(f, '[+-]?[0-9]+') AND try_cast(f AS BIGINT) IS NOT NULL
            FOR f IN [t[1], t[11]]
        ] || [
            f = '' OR regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND coalesce(isfinite(try_cast(f AS DOUBLE)), false)
            FOR f IN [t[7], t[9], t[13], t[14]]
        ] || [
            f = '' OR f SIMILAR TO '[0-9]{4}-.*' AND NOT starts_with(f, '0000') AND coalesce(
                f = strftime(try_cast(f AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                OR f = strftime(try_cast(f AS TIMESTAMP), '%Y-%m-%d'), false)
            FOR f IN [t[6], t[8]]
        ]) THEN 'ok'
        ELSE 'bad_value' END AS status
    FROM trimmed
),
accepted AS (SELECT *, if(status = 'ok', [nullif(f, '') FOR f IN fields], NULL) AS v FROM checked)
SELECT line_id, file_name, status,
    try_cast(trim(v[1]) AS BIGINT) AS campaign_id, v[2] AS name, v[3] AS category,
    v[4] AS main_category, v[5] AS currency, try_cast(trim(v[6]) AS TIMESTAMP) AS deadline,
    try_cast(trim(v[7]) AS DOUBLE) AS goal, try_cast(trim(v[8]) AS TIMESTAMP) AS launched,
    try_cast(trim(v[9]) AS DOUBLE) AS pledged, v[10] AS state,
    try_cast(trim(v[11]) AS BIGINT) AS backers, v[12] AS country,
    try_cast(trim(v[13]) AS DOUBLE) AS usd_pledged,
    try_cast(trim(v[14]) AS DOUBLE) AS usd_pledged_real
FROM accepted
