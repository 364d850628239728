SELECT *, NULL::TIMESTAMP AS exported_at, 'kept' AS origin
FROM campaigns ANTI JOIN campaign_updates USING (campaign_id)
UNION ALL BY NAME
SELECT * EXCLUDE update_id,
    if(campaign_id IN (SELECT campaign_id FROM campaigns), 'updated', 'inserted') AS origin
FROM campaign_updates
QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY exported_at DESC, update_id DESC) = 1
