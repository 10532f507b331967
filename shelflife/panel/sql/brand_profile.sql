SELECT
    brand_id,
    CASE WHEN count(activate_epoch) FILTER (seller_type = 1) > 0 THEN 1
         WHEN count(activate_epoch) FILTER (seller_type IS NULL) = 0 THEN 0 END AS brand_entered,
    CASE WHEN brand_entered = 1 THEN min(activate_epoch) END AS brand_entry_epoch,
    day(make_timestamp(brand_entry_epoch * 1000000))::INTEGER AS brand_entry_day,
    count(DISTINCT coalesce(sku_id, '')) AS brand_skus,
    count(DISTINCT typed_id) FILTER (coalesce(seller_type, 1) = 1) AS brand_t1_skus,
    count(DISTINCT typed_id) FILTER (coalesce(seller_type, 2) = 2) AS brand_t2_skus,
    count(DISTINCT typed_id) FILTER (coalesce(seller_type, 1) = 1 AND activate_epoch IS NOT NULL) AS brand_t1_activated,
    count(DISTINCT typed_id) FILTER (coalesce(seller_type, 2) = 2 AND activate_epoch IS NOT NULL) AS brand_t2_activated,
    count(DISTINCT typed_id) FILTER (coalesce(seller_type, 1) = 1 AND deactivate_epoch IS NOT NULL) AS brand_t1_deactivated,
    count(DISTINCT typed_id) FILTER (coalesce(seller_type, 2) = 2 AND deactivate_epoch IS NOT NULL) AS brand_t2_deactivated
FROM (SELECT *, coalesce(CASE WHEN seller_type IS NOT NULL THEN sku_id END, '') AS typed_id FROM sku_typed_rows)
GROUP BY brand_id
