WITH fit AS (
    SELECT list_sort(list_distinct(coalesce(list(main_category), []))) AS kinds,
        list_sort(list_distinct(coalesce(list(currency), []))) AS currencies,
        avg(g) AS goal_mean, if(min(g) < max(g), stddev_pop(g), NULL) AS goal_deviation,
        avg(backers) AS backers_mean, nullif(stddev_pop(backers), 0) AS backers_deviation
    FROM (SELECT *, if(isfinite(goal), goal, NULL) AS g FROM campaigns)
),
updates AS (SELECT DISTINCT *, (SELECT fit FROM fit) AS f FROM campaign_updates)
SELECT update_id,
    [if(main_category = level, 1, 0) FOR level IN f.kinds]
        || [if(currency = level, 1, 0) FOR level IN f.currencies] AS indicators,
    if(NOT list_contains(f.kinds, main_category), 1, 0)
        + if(NOT list_contains(f.currencies, currency), 1, 0) AS n_unseen,
    if(isfinite(goal), coalesce((goal - f.goal_mean) / f.goal_deviation, 0), NULL) AS goal_scaled,
    if(backers IS NULL, NULL, coalesce((backers - f.backers_mean) / f.backers_deviation, 0))
        AS backers_scaled
FROM updates
