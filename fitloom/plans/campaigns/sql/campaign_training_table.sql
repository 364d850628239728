-- uses: campaign_vector_cells, campaign_anova_selection
WITH scaling AS (
    SELECT feature, avg(x) AS mean, if(min(x) < max(x), stddev_pop(x), NULL) AS deviation
    FROM campaign_vector_cells JOIN campaign_anova_selection USING (feature)
    WHERE selected AND split = 'train' GROUP BY feature
)
SELECT campaign_id, feature, split, label,
    if(abs(x * 100 % 1) = 0.5, 2 * round(x * 100 / 2), round(x * 100)) / 100 AS rounded,
    coalesce((x - mean) / deviation, 0) AS scaled
FROM campaign_vector_cells JOIN scaling USING (feature)
