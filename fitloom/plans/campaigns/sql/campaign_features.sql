-- uses: campaign_clean, campaign_name_features, campaign_competition, campaign_relative_levels
SELECT campaign_clean.* EXCLUDE usd_pledged_real, syllable_count,
    month(launched)::INT AS launched_month, (isodow(launched) - 1)::INT AS launched_day,
    year(launched)::INT AS launched_year, quarter(launched)::INT AS launched_quarter,
    if(isodow(launched) > 5, 1, 0) AS is_weekend, num_words, duration, competition_quotient,
    goal_level, duration_level, competition_quotient_bucket, duration_level_bucket,
    goal_level_bucket, usd_pledged / nullif(backers, 0) AS average_amount_per_backer,
    if(currency = 'USD', 1, 0) AS currency_usd_flag
FROM campaign_clean
JOIN campaign_name_features USING (campaign_id)
JOIN campaign_competition USING (campaign_id)
JOIN campaign_relative_levels USING (campaign_id)
