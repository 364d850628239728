-- uses: dated_readings
SELECT reading_id, home_id, date_time, month, week_num, weekday, is_weekend, hour_of_day,
    time_of_day, time_of_day_encoded
FROM dated_readings
