SELECT * REPLACE (
    nullif(name, '') AS name, nullif(category, '') AS category,
    nullif(main_category, '') AS main_category, nullif(currency, '') AS currency,
    nullif(state, '') AS state, nullif(country, '') AS country,
    if(isnan(goal), NULL, goal) AS goal, if(isnan(pledged), NULL, pledged) AS pledged,
    if(isnan(usd_pledged), NULL, usd_pledged) AS usd_pledged,
    if(isnan(usd_pledged_real), NULL, usd_pledged_real) AS usd_pledged_real
)
FROM campaigns
