WITH errors AS (
    SELECT site_id, appliances - avg(appliances) OVER (PARTITION BY hour(date_time)) AS miss
    FROM energy_readings WHERE date_time IS NOT NULL AND isfinite(appliances)
)
SELECT site_id, count(*) AS n_rows, sqrt(avg(miss * miss)) AS rmse, avg(miss * miss) / 2 AS cost
FROM errors
GROUP BY site_id
