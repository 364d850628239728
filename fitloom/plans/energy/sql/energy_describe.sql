WITH cells AS (
    SELECT column_name, if(isfinite(x), x, NULL) AS x
    FROM (
        -- The extra row of nulls keeps every column in the result, even for an empty table.
        SELECT * EXCLUDE (reading_id, site_id, home_id, date_time) FROM energy_readings
        UNION ALL BY NAME SELECT NULL AS appliances
    )
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
    max(x) AS max_value
FROM cells
GROUP BY column_name
