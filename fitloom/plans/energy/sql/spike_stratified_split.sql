WITH complete AS (
    SELECT reading_id, (appliances > 150)::INT AS label
    FROM energy_readings
    WHERE date_time IS NOT NULL AND appliances > 0
        AND isfinite(COLUMNS(* EXCLUDE date_time)::DOUBLE)
),
sizes AS (
    SELECT label, count(*) AS c, sum(count(*)) OVER () AS n, (225 * n + 999) // 1000 AS t
    FROM complete GROUP BY label
),
quotas AS (
    SELECT label, t * c // n
        + (row_number() OVER (ORDER BY t * c % n DESC, label) <= t - sum(t * c // n) OVER ())::INT
        AS quota
    FROM sizes
)
SELECT reading_id, label,
    if(row_number() OVER (PARTITION BY label ORDER BY md5('108:' || reading_id)) <= quota,
        'test', 'train') AS split
FROM complete JOIN quotas USING (label)
