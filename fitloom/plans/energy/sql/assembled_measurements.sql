-- The assembled energy table without its two random controls.
-- uses: period_logs, period_messages, hourly_weather
WITH sensors AS (
    SELECT home_id, period_start,
        avg(temperature) FILTER (node = 1) AS t1, avg(humidity) FILTER (node = 1) AS rh_1,
        avg(temperature) FILTER (node = 2) AS t2, avg(humidity) FILTER (node = 2) AS rh_2,
        avg(temperature) FILTER (node = 3) AS t3, avg(humidity) FILTER (node = 3) AS rh_3,
        avg(temperature) FILTER (node = 4) AS t4, avg(humidity) FILTER (node = 4) AS rh_4,
        avg(temperature) FILTER (node = 5) AS t5, avg(humidity) FILTER (node = 5) AS rh_5,
        avg(temperature) FILTER (node = 6) AS t6, avg(humidity) FILTER (node = 6) AS rh_6,
        avg(temperature) FILTER (node = 7) AS t7, avg(humidity) FILTER (node = 7) AS rh_7,
        avg(temperature) FILTER (node = 8) AS t8, avg(humidity) FILTER (node = 8) AS rh_8,
        avg(temperature) FILTER (node = 9) AS t9, avg(humidity) FILTER (node = 9) AS rh_9
    FROM period_messages GROUP BY ALL
)
SELECT home_id, period_start AS date_time, logs.station_id, appliances, lights,
    sensors.* EXCLUDE (home_id, period_start), weather.* EXCLUDE (station_id, hour_start)
FROM period_logs AS logs
LEFT JOIN sensors USING (home_id, period_start)
LEFT JOIN hourly_weather AS weather
    ON weather.station_id = logs.station_id AND hour_start = date_trunc('hour', period_start)
