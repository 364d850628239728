-- The model campaigns with a fifth of them set aside.
-- uses: campaign_vectors
SELECT *, if(5 * (row_number() OVER (ORDER BY md5('6:' || campaign_id)) - 1) < count(*) OVER (),
    'test', 'train') AS split
FROM campaign_vectors
