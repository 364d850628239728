-- uses: campaign_clean
WITH steps AS (
    SELECT goal / (backers::DOUBLE + 1) AS threshold,
        count(*) FILTER (state = 'unsuccessful') AS pos, count(*) - pos AS neg
    FROM campaign_clean WHERE backers >= 0 GROUP BY threshold
    UNION ALL SELECT NULL, 0, 0
),
curve AS (
    SELECT row_number() OVER so_far - 1 AS point, threshold,
        sum(neg) OVER so_far / sum(neg) OVER () AS fpr,
        sum(pos) OVER so_far / sum(pos) OVER () AS tpr
    FROM steps
    WINDOW so_far AS (ORDER BY threshold DESC NULLS FIRST)
    QUALIFY sum(neg) OVER () > 0 AND sum(pos) OVER () > 0
),
slices AS (
    SELECT *, (fpr - lag(fpr) OVER along) * (tpr + lag(tpr) OVER along) / 2 AS area
    FROM curve WINDOW along AS (ORDER BY point)
)
SELECT point, threshold, fpr, tpr, sum(area) OVER () AS auc FROM slices
