-- uses: campaign_clean
WITH timed AS (
    SELECT *, floor((epoch_us(deadline) - epoch_us(launched)) / 86400e6)::INT AS duration
    FROM campaign_clean
),
levels AS (
    SELECT campaign_id, goal / avg(goal) OVER kind AS g,
        duration / nullif(avg(duration) OVER kind, 0) AS d
    FROM timed WHERE main_category IS NOT NULL
    WINDOW kind AS (PARTITION BY main_category)
)
SELECT campaign_id, duration, g AS goal_level, d AS duration_level,
    CASE WHEN g <= 0.5 THEN 0 WHEN g <= 1.5 THEN 1 WHEN g <= 5 THEN 2 WHEN g <= 200 THEN 3
        END AS goal_level_bucket,
    CASE WHEN d <= 0 THEN NULL WHEN d <= 0.25 THEN 0 WHEN d <= 1 THEN 1 WHEN d <= 2 THEN 2
        WHEN d <= 4 THEN 3 END AS duration_level_bucket
FROM timed LEFT JOIN levels USING (campaign_id)
