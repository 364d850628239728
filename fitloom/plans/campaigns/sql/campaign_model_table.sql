-- uses: campaign_vectors
SELECT campaign_id, label, numbers[1] AS average_amount_per_backer, numbers[2] AS goal_level,
    numbers[3] AS competition_quotient, numbers[4] AS syllable_count, numbers[5] AS backers,
    numbers[6] AS duration, indicators
FROM campaign_vectors
