-- Every model campaign with its numbers, its indicators and the names of both.
-- uses: campaign_features
WITH levels AS (
    SELECT ['main_category_' || v FOR v IN list_sort(list_distinct(list(main_category)))]
        || ['launched_year_' || v FOR v IN list_sort(list_distinct(list(launched_year)))]
        || ['launched_quarter_' || v FOR v IN list_sort(list_distinct(list(launched_quarter)))]
        || ['is_weekend_' || v FOR v IN list_sort(list_distinct(list(is_weekend)))]
        || ['duration_level_bucket_' || v FOR v IN range(4)] AS names
    FROM campaign_features
),
described AS (
    SELECT campaign_id, (state = 'unsuccessful')::INT AS label, (SELECT names FROM levels) AS known,
        [average_amount_per_backer, goal_level, competition_quotient, syllable_count, backers,
            duration]::DOUBLE[] AS numbers,
        ['main_category_' || main_category, 'launched_year_' || launched_year,
            'launched_quarter_' || launched_quarter, 'is_weekend_' || is_weekend,
            'duration_level_bucket_' || duration_level_bucket] AS held
    FROM campaign_features
)
SELECT campaign_id, label, numbers,
    [if(list_contains(held, level), 1, 0) FOR level IN known] AS indicators,
    ['average_amount_per_backer', 'goal_level', 'competition_quotient', 'syllable_count', 'backers',
        'duration'] || known AS names
FROM described
WHERE len([x FOR x IN numbers IF isfinite(x)]) = 6
