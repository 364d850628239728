-- uses: campaign_clean
WITH cells AS (
    UNPIVOT campaign_clean ON main_category, category, country, currency
    INTO NAME clustering VALUE cluster
),
counts AS (
    SELECT clustering, cluster, count(*) AS n_rows,
        count(*) FILTER (state = 'unsuccessful') AS n_positive
    FROM cells GROUP BY ALL
)
SELECT *, n_positive / nullif(sum(n_positive) OVER (PARTITION BY clustering), 0) AS positive_share
FROM counts
