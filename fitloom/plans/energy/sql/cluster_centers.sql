-- uses: sensor_memberships
SELECT clustering, cluster, feature, if(min(x) = max(x), min(x), avg(x)) AS center,
    count(*) AS n_rows
FROM sensor_memberships
GROUP BY ALL
