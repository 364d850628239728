WITH cells AS (
    SELECT site_id, feature, isfinite(v) AND isfinite(appliances) AS usable,
        if(usable, v, NULL) AS x, if(usable, appliances, NULL) AS y
    FROM (SELECT * EXCLUDE (reading_id, home_id, date_time) FROM energy_readings)
    UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (site_id, appliances))))
)
SELECT site_id, feature, count(x) AS n,
    CASE WHEN min(x) < max(x) AND min(y) < max(y)
        THEN if(abs(corr(x, y)) < 1e-6, 0, corr(x, y)) END AS r
FROM cells
GROUP BY site_id, feature
