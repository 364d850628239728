-- The last report of every station and clock hour.
SELECT station_id, date_trunc('hour', observed_at) AS hour_start,
    if(isfinite(t_out), t_out, NULL) AS t_out,
    if(isfinite(press_mm_hg), press_mm_hg, NULL) AS press_mm_hg,
    if(isfinite(rh_out), rh_out, NULL) AS rh_out,
    if(isfinite(windspeed), windspeed, NULL) AS windspeed,
    if(isfinite(visibility), visibility, NULL) AS visibility,
    if(isfinite(tdewpoint), tdewpoint, NULL) AS tdewpoint
FROM weather_reports
QUALIFY report_id = max(report_id) OVER (PARTITION BY station_id, date_trunc('hour', observed_at))
