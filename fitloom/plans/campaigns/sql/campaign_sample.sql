-- uses: campaign_vectors
SELECT campaign_id, label, row_number() OVER (ORDER BY md5('0:' || campaign_id)) AS draw_no,
    draw_no <= 10000 AS in_small_sample
FROM campaign_vectors
QUALIFY draw_no <= 30000
