-- uses: period_logs, period_messages
WITH sensors AS (
    SELECT home_id, period_start, count(*) AS heard, count(DISTINCT node) AS nodes
    FROM period_messages GROUP BY ALL
)
SELECT home_id, period_start, coalesce(n_logs, 0) AS n_logs, coalesce(heard, 0) AS n_messages,
    coalesce(nodes, 0)::INT AS n_nodes, appliances,
    CASE WHEN heard IS NULL THEN 'meter_only' WHEN log_id IS NULL THEN 'sensors_only'
        ELSE 'both' END AS coverage
FROM period_logs FULL JOIN sensors USING (home_id, period_start)
