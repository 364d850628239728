WITH finite AS (SELECT appliances AS v FROM energy_readings WHERE isfinite(appliances)),
spread AS (
    SELECT unnest(range(100))::INT AS point, min(v) AS lo, max(v) AS hi,
        stddev_samp(v) * pow(count(*), -0.2) AS h
    FROM finite HAVING min(v) < max(v)
),
grid AS (SELECT point, lo - 3 * h + point * (hi - lo + 6 * h) / 99 AS x, h FROM spread),
curve AS (
    SELECT *, (SELECT avg(exp(-pow((x - v) / h, 2) / 2)) FROM finite) / (h * sqrt(2 * pi())) AS y
    FROM grid
)
SELECT point, x, if(y < 1e-12, 0, y) AS density, h AS bandwidth FROM curve
