WITH campaign_gaps AS (
    SELECT count(*) AS n_rows, count(CASE WHEN COLUMNS(*) IS NULL
        OR typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan' THEN 1 END)
    FROM campaigns
),
reading_gaps AS (
    SELECT count(*) AS n_rows, count(CASE WHEN COLUMNS(*) IS NULL
        OR typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan' THEN 1 END)
    FROM energy_readings
),
gaps AS (
    SELECT 'campaigns' AS table_name, *
    FROM (UNPIVOT campaign_gaps ON COLUMNS(* EXCLUDE n_rows) INTO NAME column_name VALUE n_missing)
    UNION ALL
    SELECT 'energy_readings', *
    FROM (UNPIVOT reading_gaps ON COLUMNS(* EXCLUDE n_rows) INTO NAME column_name VALUE n_missing)
),
shares AS (SELECT *, 10000 * n_missing / nullif(n_rows, 0) AS points FROM gaps)
SELECT table_name, column_name, n_missing,
    if(points % 1 = 0.5, 2 * round(points / 2), round(points)) / 100 AS missing_percent, n_rows,
    (count(*) OVER whole)::INT AS n_columns, max(n_missing) OVER whole > 0 AS any_missing
FROM shares
WINDOW whole AS (PARTITION BY table_name)
