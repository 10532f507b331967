SELECT
    order_id, user_id, o.sku_id, o.seller_type, request_epoch, quantity, final_unit_price, product_space, m.brand_id,
    (space_entry_epoch IS NOT NULL AND request_epoch >= space_entry_epoch)::INTEGER AS after_entry,
    (brand_entry_epoch IS NOT NULL AND request_epoch >= brand_entry_epoch)::INTEGER AS after_brand_entry
FROM order_cleaning_job o
JOIN sku_master m ON m.sku_id IS NOT DISTINCT FROM o.sku_id AND m.seller_type IS NOT DISTINCT FROM o.seller_type
JOIN brand_profile b ON b.brand_id IS NOT DISTINCT FROM m.brand_id
