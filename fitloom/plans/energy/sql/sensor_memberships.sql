-- One row per complete, dated reading, calendar grouping and sensor.
WITH complete AS (
    SELECT reading_id, date_time, COLUMNS('^(t|rh_)[1-9]$')
    FROM energy_readings WHERE date_time IS NOT NULL AND isfinite(COLUMNS('^(t|rh_)[1-9]$'))
),
cells AS (UNPIVOT complete ON COLUMNS('^(t|rh_)[1-9]$') INTO NAME feature VALUE x)
SELECT reading_id, feature, x, unnest(['hour', 'weekday', 'month']) AS clustering,
    unnest([hour(date_time), isodow(date_time) - 1, month(date_time)])::INT AS cluster
FROM cells
