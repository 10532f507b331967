SELECT
    m.sku_id, f.day_of_month, m.* EXCLUDE (sku_id),
    coalesce(f.day_of_month >= m.space_entry_day, FALSE)::INTEGER AS after_entry,
    coalesce(u.units_sold, 0) AS units_sold,
    f.unit_price
FROM sku_master m
JOIN daily_price_fill f ON f.sku_id IS NOT DISTINCT FROM m.sku_id
LEFT JOIN (SELECT DISTINCT sku_id, day_of_month, units_sold FROM sku_order_merge_job) u
    ON u.sku_id IS NOT DISTINCT FROM m.sku_id AND u.day_of_month = f.day_of_month
