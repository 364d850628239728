-- The readings whose target and 21 screened features are all finite.
-- uses: dated_readings
SELECT * FROM (
    SELECT reading_id, home_id, appliances,
        lights, rh_1, t2, rh_2, t3, t4, rh_6, t7, rh_7, t8, rh_8, rh_9, t_out, press_mm_hg,
        rh_out, windspeed, tdewpoint, rv2, month, is_weekend, time_of_day_encoded
    FROM dated_readings
)
WHERE isfinite(COLUMNS(*)::DOUBLE)
