-- uses: energy_one_hot_table
WITH cells AS (
    UNPIVOT energy_one_hot_table ON COLUMNS(* EXCLUDE (reading_id, appliances))
    INTO NAME feature VALUE x
),
found AS (
    SELECT feature, count(*) AS n, corr(x, appliances) AS r
    FROM cells WHERE appliances IS NOT NULL GROUP BY feature
    HAVING min(x) < max(x) AND min(appliances) < max(appliances)
)
SELECT feature, (row_number() OVER (ORDER BY round(abs(r), 9) DESC, feature))::INT AS rank, n, r
FROM found
QUALIFY rank <= 10
