-- uses: campaign_clean
WITH weeks AS (SELECT *, year(launched) || '_' || week(launched) AS year_week FROM campaign_clean),
peers AS (
    SELECT campaign_id, count(*) OVER (PARTITION BY main_category, year_week) AS week_launches,
        week_launches * count(DISTINCT year_week) OVER kind / count(*) OVER kind AS q
    FROM weeks WHERE main_category IS NOT NULL AND launched IS NOT NULL
    WINDOW kind AS (PARTITION BY main_category)
)
SELECT campaign_id, year_week, week_launches, q AS competition_quotient,
    CASE WHEN q <= 0.25 THEN 0 WHEN q <= 1 THEN 1 WHEN q <= 1.5 THEN 2 WHEN q <= 2.5 THEN 3
        WHEN q <= 10 THEN 4 END AS competition_quotient_bucket
FROM weeks LEFT JOIN peers USING (campaign_id)
