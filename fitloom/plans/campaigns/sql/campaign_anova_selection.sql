-- uses: campaign_vector_cells
WITH classes AS (
    SELECT feature, j, label, count(*) AS n, if(min(x) = max(x), min(x), avg(x)) AS mean,
        if(min(x) = max(x), 0, var_pop(x) * count(*)) AS squares
    FROM campaign_vector_cells WHERE split = 'train' GROUP BY feature, j, label
),
scored AS (
    SELECT feature, j, max(mean) - min(mean) AS gap,
        CASE WHEN count(*) = 2 AND sum(squares) > 0
            THEN gap * gap * product(n) / sum(n) * (sum(n) - 2) / sum(squares) END AS f_score
    FROM classes GROUP BY feature, j
)
SELECT feature, f_score,
    (row_number() OVER (ORDER BY
        coalesce(printf('%.8e', f_score), if(gap > 0, 'inf', '-inf'))::DOUBLE DESC, j
    ))::INT AS rank,
    rank <= 14 AS selected
FROM scored
