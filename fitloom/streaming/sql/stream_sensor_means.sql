-- uses: period_messages
SELECT home_id, node, period_start, count(*) AS n_messages, avg(temperature) AS temperature,
    avg(humidity) AS humidity
FROM period_messages
GROUP BY ALL
