SELECT t.*, s.* EXCLUDE (product_space), b.* EXCLUDE (brand_id)
FROM sku_typed_rows t
JOIN product_space_profile s ON s.product_space = t.product_space
JOIN brand_profile b ON b.brand_id IS NOT DISTINCT FROM t.brand_id
