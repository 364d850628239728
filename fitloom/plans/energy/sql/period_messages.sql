-- Every usable sensor message once, with its 10-minute period.
SELECT DISTINCT message_id, home_id, node, time_bucket(INTERVAL 10 MINUTE, sent_at) AS period_start,
    if(isfinite(temperature), temperature, NULL) AS temperature,
    if(isfinite(humidity), humidity, NULL) AS humidity
FROM sensor_messages
WHERE sent_at IS NOT NULL AND node BETWEEN 1 AND 9
