-- uses: campaign_split
SELECT campaign_id, label, ((row_number() OVER plain - 1) % 3)::INT AS plain_fold,
    ((row_number() OVER stratified - 1) % 3)::INT AS fold_of_3,
    ((row_number() OVER stratified - 1) % 5)::INT AS fold_of_5
FROM campaign_split
WHERE split = 'train'
WINDOW plain AS (ORDER BY md5('1:' || campaign_id)),
    stratified AS (PARTITION BY label ORDER BY md5('1:' || campaign_id))
