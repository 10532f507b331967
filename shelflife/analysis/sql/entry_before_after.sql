SELECT
    product_space, space_entry_day,
    count(DISTINCT coalesce(sku_id, '')) AS n_skus,
    avg(units_sold) FILTER (after_entry = 0) AS units_before,
    avg(units_sold) FILTER (after_entry = 1) AS units_after,
    avg(n_clicks) FILTER (after_entry = 0) AS clicks_before,
    avg(n_clicks) FILTER (after_entry = 1) AS clicks_after,
    avg(unit_price) FILTER (after_entry = 0) AS price_before,
    avg(unit_price) FILTER (after_entry = 1) AS price_after
FROM click_panel_job
WHERE seller_type = 2 AND space_entry_day IS NOT NULL
GROUP BY product_space, space_entry_day
