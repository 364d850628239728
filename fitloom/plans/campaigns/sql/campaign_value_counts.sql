WITH cells AS (
    UNPIVOT campaigns ON state, main_category, category, currency, country
    INTO NAME column_name VALUE column_value
)
SELECT column_name, column_value, count(*) AS n_rows,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_value))::INT AS rank
FROM cells
GROUP BY column_name, column_value
