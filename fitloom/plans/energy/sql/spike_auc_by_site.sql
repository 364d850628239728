WITH ranked AS (
    SELECT site_id, appliances > 120 AS spike,
        rank() OVER (PARTITION BY site_id ORDER BY t3)
            + (count(*) OVER (PARTITION BY site_id, t3) - 1) / 2 AS mid_rank
    FROM energy_readings WHERE isfinite(t3) AND isfinite(appliances) AND appliances > 0
)
SELECT site_id, count(*) FILTER (spike) AS n_positive, count(*) FILTER (NOT spike) AS n_negative,
    (avg(mid_rank) FILTER (spike) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc
FROM ranked
GROUP BY site_id
