SELECT
    m.sku_id, m.seller_type, m.brand_id, m.product_space, m.space_entry_epoch,
    s.first_listed AS space_platform_epoch,
    ((s.first_listed - m.space_entry_epoch) // 86400)::INT AS space_lag_days,
    p.brand_entry_epoch,
    b.first_listed AS brand_platform_epoch,
    ((b.first_listed - p.brand_entry_epoch) // 86400)::INT AS brand_lag_days
FROM sku_master m
JOIN brand_profile p ON p.brand_id IS NOT DISTINCT FROM m.brand_id
LEFT JOIN (SELECT product_space, min(activate_epoch) AS first_listed FROM sku_typed_rows WHERE seller_type = 1 GROUP BY 1) s
    ON s.product_space = m.product_space
LEFT JOIN (SELECT brand_id, min(activate_epoch) AS first_listed FROM sku_typed_rows WHERE seller_type = 1 GROUP BY 1) b
    ON b.brand_id IS NOT DISTINCT FROM m.brand_id
