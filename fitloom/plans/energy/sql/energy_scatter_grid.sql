-- uses: dated_readings
WITH cells AS (
    UNPIVOT (SELECT appliances AS y, lights, time_of_day_encoded, month, is_weekend
        FROM dated_readings)
    ON COLUMNS(* EXCLUDE y) INTO NAME feature VALUE x
),
placed AS (
    SELECT feature,
        25 * (x - min(x) OVER plot) / nullif(max(x) OVER plot - min(x) OVER plot, 0) AS across,
        25 * (y - min(y) OVER plot) / nullif(max(y) OVER plot - min(y) OVER plot, 0) AS up
    FROM cells WHERE isfinite(x) AND isfinite(y)
    WINDOW plot AS (PARTITION BY feature)
)
SELECT feature, least(floor(coalesce(across, 0)), 24)::INT AS x_bin,
    least(floor(coalesce(up, 0)), 24)::INT AS y_bin, count(*) AS n_rows
FROM placed
GROUP BY ALL
