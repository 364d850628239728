-- uses: energy_csv_fields
WITH cells AS (
    SELECT file_name, unnest(range(1, 30))::INT AS field_no,
        unnest([nullif(f, '') FOR f IN fields]) AS f
    FROM energy_csv_fields WHERE fields IS NOT NULL
)
SELECT file_name, field_no, count(f) AS n_values, count(*) - count(f) AS n_missing,
    CASE
        WHEN count(f) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(f, '[+-]?[0-9]+'))
            AND count(try_cast(f AS BIGINT)) = count(f) THEN 'bigint'
        WHEN bool_and(regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
            AND count(*) FILTER (isfinite(try_cast(f AS DOUBLE))) = count(f) THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM cells
GROUP BY file_name, field_no
