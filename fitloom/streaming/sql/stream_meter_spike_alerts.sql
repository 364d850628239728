-- uses: period_logs, hourly_weather
SELECT home_id, period_start, log_id, appliances, t_out
FROM period_logs AS logs
LEFT JOIN hourly_weather AS weather
    ON weather.station_id = logs.station_id AND hour_start = date_trunc('hour', period_start)
WHERE appliances > 150
