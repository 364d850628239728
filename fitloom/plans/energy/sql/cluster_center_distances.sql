-- uses: cluster_centers
WITH pairs AS (
    SELECT clustering, a.cluster AS cluster_a, b.cluster AS cluster_b,
        sqrt(sum(pow(a.center - b.center, 2))) AS distance
    FROM cluster_centers AS a JOIN cluster_centers AS b USING (clustering, feature)
    WHERE a.cluster < b.cluster GROUP BY ALL
)
SELECT *, min(distance) OVER whole AS min_distance, avg(distance) OVER whole AS mean_distance,
    max(distance) OVER whole AS max_distance
FROM pairs
WINDOW whole AS (PARTITION BY clustering)
