-- The last meter log of every home and 10-minute period.
SELECT DISTINCT home_id, time_bucket(INTERVAL 10 MINUTE, logged_at) AS period_start, log_id,
    station_id, if(isfinite(appliances), appliances, NULL) AS appliances,
    if(isfinite(lights), lights, NULL) AS lights, count(DISTINCT log_id) OVER period AS n_logs
FROM meter_logs
WHERE logged_at IS NOT NULL
WINDOW period AS (PARTITION BY home_id, time_bucket(INTERVAL 10 MINUTE, logged_at))
QUALIFY log_id = max(log_id) OVER period
