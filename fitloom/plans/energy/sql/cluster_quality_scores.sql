-- uses: sensor_memberships, cluster_centers, cluster_center_distances
WITH gaps AS (
    SELECT clustering, cluster, reading_id, sqrt(sum(pow(x - center, 2))) AS gap
    FROM sensor_memberships JOIN cluster_centers USING (clustering, cluster, feature) GROUP BY ALL
),
scatters AS (SELECT clustering, cluster, count(*) AS n, avg(gap) AS scatter FROM gaps GROUP BY ALL),
ratios AS (
    SELECT p.clustering, unnest([cluster_a, cluster_b]) AS cluster,
        if(distance = 0, 0, (a.scatter + b.scatter) / distance) AS overlap
    FROM cluster_center_distances AS p
    JOIN scatters AS a ON (a.clustering, a.cluster) = (p.clustering, cluster_a)
    JOIN scatters AS b ON (b.clustering, b.cluster) = (p.clustering, cluster_b)
),
worst AS (SELECT clustering, cluster, max(overlap) AS overlap FROM ratios GROUP BY ALL)
SELECT clustering, count(*)::INT AS n_clusters, stddev_samp(n) AS size_stddev,
    avg(overlap) AS davies_bouldin
FROM scatters LEFT JOIN worst USING (clustering, cluster)
GROUP BY clustering
