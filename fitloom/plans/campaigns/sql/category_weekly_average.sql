-- uses: campaign_clean
SELECT main_category, count(*) AS n_campaigns,
    count(DISTINCT (year(launched), week(launched))) AS active_weeks,
    n_campaigns / active_weeks AS weekly_average
FROM campaign_clean
WHERE main_category IS NOT NULL AND launched IS NOT NULL
GROUP BY main_category
