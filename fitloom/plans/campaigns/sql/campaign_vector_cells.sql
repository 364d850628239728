-- One row per model campaign and element of its vector.
-- uses: campaign_split
SELECT campaign_id, split, label, unnest(names) AS feature,
    unnest(numbers || indicators::DOUBLE[]) AS x, generate_subscripts(names, 1) AS j,
    len(names) AS width
FROM campaign_split
