-- uses: campaign_features
SELECT main_category, competition_quotient_bucket, count(*) AS n_campaigns,
    count(*) FILTER (state = 'successful') AS n_successful,
    n_successful / n_campaigns AS success_rate, avg(goal_level) AS mean_goal_level,
    coalesce(sum(usd_pledged), 0) AS total_usd_pledged
FROM campaign_features
WHERE competition_quotient_bucket IS NOT NULL
GROUP BY main_category, competition_quotient_bucket
