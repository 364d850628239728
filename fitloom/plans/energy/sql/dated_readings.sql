-- Every reading with its calendar features.
WITH dated AS (
    SELECT *, month(date_time)::INT AS month, week(date_time)::INT AS week_num,
        (isodow(date_time) - 1)::INT AS weekday, if(isodow(date_time) = 7, 1, 0) AS is_weekend,
        hour(date_time)::INT AS hour_of_day,
        CASE WHEN hour(date_time) < 6 THEN 'sleep_time'
            WHEN hour(date_time) < 9 THEN 'morning_time'
            WHEN hour(date_time) < 18 THEN 'work_hours'
            ELSE 'night_time' END AS time_of_day
    FROM energy_readings
)
SELECT *, (dense_rank() OVER (ORDER BY time_of_day) - 1)::INT AS time_of_day_encoded FROM dated
