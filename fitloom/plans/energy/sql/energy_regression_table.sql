-- uses: screened_readings
WITH parted AS (
    SELECT * EXCLUDE home_id,
        if(1000 * (row_number() OVER (ORDER BY md5('108:' || reading_id)) - 1)
            < 225 * count(*) OVER (), 'test', 'train') AS split
    FROM screened_readings
),
cells AS (
    UNPIVOT (SELECT * FROM parted) ON COLUMNS(* EXCLUDE (reading_id, split, appliances))
    INTO NAME feature VALUE x
),
scaling AS (
    SELECT feature, avg(x) AS mean, if(min(x) < max(x), stddev_pop(x), NULL) AS deviation
    FROM cells WHERE split = 'train' GROUP BY feature
),
scaled AS (
    SELECT reading_id, split, appliances,
        map(list(feature), list(coalesce((x - mean) / deviation, 0))) AS z
    FROM cells LEFT JOIN scaling USING (feature)
    GROUP BY ALL
)
SELECT reading_id, split, appliances, 1::DOUBLE AS intercept,
    z['lights'] AS lights, z['rh_1'] AS rh_1, z['t2'] AS t2, z['rh_2'] AS rh_2, z['t3'] AS t3,
    z['t4'] AS t4, z['rh_6'] AS rh_6, z['t7'] AS t7, z['rh_7'] AS rh_7, z['t8'] AS t8,
    z['rh_8'] AS rh_8, z['rh_9'] AS rh_9, z['t_out'] AS t_out, z['press_mm_hg'] AS press_mm_hg,
    z['rh_out'] AS rh_out, z['windspeed'] AS windspeed, z['tdewpoint'] AS tdewpoint,
    z['rv2'] AS rv2, z['month'] AS month, z['is_weekend'] AS is_weekend,
    z['time_of_day_encoded'] AS time_of_day_encoded
FROM scaled
