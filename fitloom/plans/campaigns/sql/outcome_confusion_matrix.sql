-- uses: campaign_clean
WITH scored AS (
    SELECT main_category, state = 'unsuccessful' AS failed, backers < 25 AS flagged
    FROM campaign_clean WHERE main_category IS NOT NULL AND backers IS NOT NULL
)
SELECT main_category, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS predicted,
    unnest([
        count(*) FILTER (NOT failed AND NOT flagged), count(*) FILTER (NOT failed AND flagged),
        count(*) FILTER (failed AND NOT flagged), count(*) FILTER (failed AND flagged)
    ]) AS n_rows,
    avg((failed = flagged)::INT) AS accuracy, avg((failed <> flagged)::INT) AS error_rate
FROM scored
GROUP BY main_category
