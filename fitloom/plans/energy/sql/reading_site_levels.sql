SELECT reading_id, site_id, count(wh) OVER site AS site_readings,
    count(DISTINCT date_time) OVER site AS site_periods, avg(wh) OVER site AS site_mean,
    wh / nullif(avg(wh) OVER site, 0) AS use_level
FROM (SELECT *, if(isfinite(appliances), appliances, NULL) AS wh FROM energy_readings)
WINDOW site AS (PARTITION BY site_id)
