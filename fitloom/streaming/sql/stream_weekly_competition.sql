-- uses: campaign_upsert
SELECT main_category, year(launched)::INT AS launched_year, week(launched)::INT AS launched_week,
    count(*) AS week_launches,
    count(*) / avg(count(*)) OVER (PARTITION BY main_category) AS competition_quotient
FROM campaign_upsert
WHERE state IN ('successful', 'failed', 'canceled', 'suspended') AND isfinite(goal) AND goal > 100
    AND main_category IS NOT NULL AND launched IS NOT NULL
GROUP BY main_category, launched_year, launched_week
