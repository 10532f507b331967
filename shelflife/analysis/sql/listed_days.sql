SELECT
    p.sku_id, p.product_space, day_of_month, deactivate_epoch, units_sold, n_clicks,
    epoch(make_date(2023, 3, day_of_month))::BIGINT AS day_epoch,
    coalesce(day_epoch >= space_platform_epoch, false)::INT AS after_entry
FROM click_panel_job p
JOIN platform_entry_job e ON e.sku_id IS NOT DISTINCT FROM p.sku_id
WHERE p.seller_type = 2 AND space_entered IS NOT NULL AND coalesce(day_epoch >= activate_epoch, true)
