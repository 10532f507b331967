SELECT sku_id, day_of_month, count(*) AS n_clicks, count(DISTINCT coalesce(user_id, '')) AS n_clickers
FROM click_cleaning
GROUP BY sku_id, day_of_month
