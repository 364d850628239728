-- uses: dated_readings
SELECT reading_id,
    if(isfinite(appliances), appliances, NULL) AS appliances,
    if(isfinite(lights), lights, NULL) AS lights, if(isfinite(t1), t1, NULL) AS t1,
    if(isfinite(rh_1), rh_1, NULL) AS rh_1, if(isfinite(t2), t2, NULL) AS t2,
    if(isfinite(rh_2), rh_2, NULL) AS rh_2, if(isfinite(t3), t3, NULL) AS t3,
    if(isfinite(rh_3), rh_3, NULL) AS rh_3, if(isfinite(t4), t4, NULL) AS t4,
    if(isfinite(rh_4), rh_4, NULL) AS rh_4, if(isfinite(t5), t5, NULL) AS t5,
    if(isfinite(rh_5), rh_5, NULL) AS rh_5, if(isfinite(t6), t6, NULL) AS t6,
    if(isfinite(rh_6), rh_6, NULL) AS rh_6, if(isfinite(t7), t7, NULL) AS t7,
    if(isfinite(rh_7), rh_7, NULL) AS rh_7, if(isfinite(t8), t8, NULL) AS t8,
    if(isfinite(rh_8), rh_8, NULL) AS rh_8, if(isfinite(t9), t9, NULL) AS t9,
    if(isfinite(rh_9), rh_9, NULL) AS rh_9, if(isfinite(t_out), t_out, NULL) AS t_out,
    if(isfinite(press_mm_hg), press_mm_hg, NULL) AS press_mm_hg,
    if(isfinite(rh_out), rh_out, NULL) AS rh_out,
    if(isfinite(windspeed), windspeed, NULL) AS windspeed,
    if(isfinite(visibility), visibility, NULL) AS visibility,
    if(isfinite(tdewpoint), tdewpoint, NULL) AS tdewpoint, if(isfinite(rv1), rv1, NULL) AS rv1,
    if(isfinite(rv2), rv2, NULL) AS rv2,
    month, is_weekend,
    (time_of_day = 'morning_time')::INT AS time_of_day_morning_time,
    (time_of_day = 'night_time')::INT AS time_of_day_night_time,
    (time_of_day = 'sleep_time')::INT AS time_of_day_sleep_time,
    (time_of_day = 'work_hours')::INT AS time_of_day_work_hours
FROM dated_readings
