SELECT * REPLACE (
    if(state = 'successful', state, 'unsuccessful') AS state,
    if(isfinite(pledged), pledged, NULL) AS pledged,
    CASE WHEN isfinite(usd_pledged) THEN usd_pledged
        WHEN isfinite(usd_pledged_real) THEN usd_pledged_real END AS usd_pledged,
    if(isfinite(usd_pledged_real), usd_pledged_real, NULL) AS usd_pledged_real
)
FROM campaigns
WHERE state IN ('successful', 'failed', 'canceled', 'suspended') AND isfinite(goal) AND goal > 100
