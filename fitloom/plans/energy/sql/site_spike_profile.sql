-- uses: dated_readings
WITH labelled AS (
    SELECT *, if(isfinite(appliances) AND appliances > 0, appliances, NULL) AS wh
    FROM dated_readings
)
SELECT site_id, time_of_day, count(*) AS n_readings, count(wh) AS n_labelled,
    count(*) FILTER (wh > 120) AS spikes_120, count(*) FILTER (wh > 150) AS spikes_150,
    sum(wh) AS total_wh, avg(wh) AS mean_wh, avg((wh > 120)::INT) AS spike_share
FROM labelled
GROUP BY site_id, time_of_day
