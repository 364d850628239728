-- uses: dated_readings
SELECT reading_id, home_id, date_time, month, week_num, weekday, is_weekend, hour_of_day,
    time_of_day,
    list_position(['morning_time', 'night_time', 'sleep_time', 'work_hours'], time_of_day) - 1
        AS time_of_day_encoded,
    if(isfinite(appliances) AND appliances > 0, (appliances > 120)::INT, NULL) AS spike_alert
FROM dated_readings
