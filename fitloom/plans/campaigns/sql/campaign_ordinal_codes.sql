SELECT campaign_id,
    if(main_category IS NULL, -1, dense_rank() OVER (ORDER BY main_category) - 1)::INT
        AS main_category_code,
    if(category IS NULL, -1, dense_rank() OVER (ORDER BY category) - 1)::INT
        AS category_code,
    if(currency IS NULL, -1, dense_rank() OVER (ORDER BY currency) - 1)::INT
        AS currency_code,
    if(country IS NULL, -1, dense_rank() OVER (ORDER BY country) - 1)::INT
        AS country_code,
    if(year(launched) IS NULL, -1, dense_rank() OVER (ORDER BY year(launched)) - 1)::INT
        AS year_code
FROM campaigns
