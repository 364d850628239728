WITH finite AS (SELECT appliances AS x FROM energy_readings WHERE isfinite(appliances)),
bins AS (
    SELECT unnest(range(25))::INT AS bin, count(*) AS n,
        min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM finite HAVING count(*) > 0
),
counted AS (
    SELECT bin, n, lo, (hi - lo) / 25 AS width, count(x) AS n_rows
    FROM bins LEFT JOIN finite ON bin = least(floor(25 * (x - lo) / (hi - lo)), 24)
    GROUP BY ALL
)
SELECT bin, lo + bin * width AS lower_edge, lo + (bin + 1) * width AS upper_edge, n_rows,
    n_rows / (n * width) AS density
FROM counted
