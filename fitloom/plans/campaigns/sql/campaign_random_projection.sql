-- uses: campaign_vector_cells
WITH places AS (
    SELECT j, 1 / sqrt(width) AS p, unnest(range(1, 11)) AS c
    FROM (SELECT DISTINCT j, width FROM campaign_vector_cells)
),
matrix AS (
    SELECT j, c, ('0x' || left(md5('0:' || j || ':' || c), 8))::BIGINT / pow(2, 32) AS u,
        CASE WHEN u < p / 2 THEN 1 WHEN u < p THEN -1 ELSE 0 END / sqrt(10 * p) AS weight
    FROM places
)
SELECT campaign_id,
    sum(x * weight) FILTER (c = 1) AS rp1, sum(x * weight) FILTER (c = 2) AS rp2,
    sum(x * weight) FILTER (c = 3) AS rp3, sum(x * weight) FILTER (c = 4) AS rp4,
    sum(x * weight) FILTER (c = 5) AS rp5, sum(x * weight) FILTER (c = 6) AS rp6,
    sum(x * weight) FILTER (c = 7) AS rp7, sum(x * weight) FILTER (c = 8) AS rp8,
    sum(x * weight) FILTER (c = 9) AS rp9, sum(x * weight) FILTER (c = 10) AS rp10
FROM campaign_vector_cells JOIN matrix USING (j)
GROUP BY campaign_id
