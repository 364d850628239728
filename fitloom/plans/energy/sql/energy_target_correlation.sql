-- uses: dated_readings
WITH names AS (
    SELECT unnest([
        'lights', 't1', 'rh_1', 't2', 'rh_2', 't3', 'rh_3', 't4', 'rh_4', 't5', 'rh_5', 't6',
        'rh_6', 't7', 'rh_7', 't8', 'rh_8', 't9', 'rh_9', 't_out', 'press_mm_hg', 'rh_out',
        'windspeed', 'visibility', 'tdewpoint', 'rv1', 'rv2', 'month', 'is_weekend',
        'time_of_day_encoded'
    ]) AS feature
),
cells AS (
    UNPIVOT (SELECT * EXCLUDE (date_time, time_of_day) FROM dated_readings)
    ON COLUMNS(* EXCLUDE appliances) INTO NAME feature VALUE x
),
found AS (
    SELECT feature, count(*) AS n,
        if(min(x) < max(x) AND min(appliances) < max(appliances), corr(x, appliances), NULL) AS r
    FROM cells WHERE isfinite(x) AND isfinite(appliances) GROUP BY feature
)
SELECT feature, coalesce(n, 0) AS n, r, abs(r) AS abs_r,
    (row_number() OVER (ORDER BY round(abs(r), 9) DESC NULLS LAST, feature))::INT AS rank
FROM names LEFT JOIN found USING (feature)
