SELECT
    product_space,
    CASE WHEN bool_and(coalesce(seller_type IN (1, 2), FALSE)) THEN
        CASE WHEN max(seller_type) = 1 THEN 'Only Type 1' WHEN min(seller_type) = 2 THEN 'Only Type 2' ELSE 'Combination' END
    END AS space_class,
    CASE WHEN count(activate_epoch) FILTER (seller_type = 1) > 0 THEN 1
         WHEN count(activate_epoch) FILTER (seller_type IS NULL) = 0 THEN 0 END AS space_entered,
    CASE WHEN space_entered = 1 THEN min(activate_epoch) END AS space_entry_epoch,
    day(make_timestamp(space_entry_epoch * 1000000))::INTEGER AS space_entry_day,
    count(DISTINCT coalesce(sku_id, '')) AS space_skus,
    count(DISTINCT typed_id) FILTER (coalesce(seller_type, 1) = 1) AS space_t1_skus,
    count(DISTINCT typed_id) FILTER (coalesce(seller_type, 2) = 2) AS space_t2_skus,
    count(DISTINCT typed_id) FILTER (coalesce(seller_type, 1) = 1 AND activate_epoch IS NOT NULL) AS space_t1_activated,
    count(DISTINCT typed_id) FILTER (coalesce(seller_type, 2) = 2 AND activate_epoch IS NOT NULL) AS space_t2_activated,
    count(DISTINCT typed_id) FILTER (coalesce(seller_type, 1) = 1 AND deactivate_epoch IS NOT NULL) AS space_t1_deactivated,
    count(DISTINCT typed_id) FILTER (coalesce(seller_type, 2) = 2 AND deactivate_epoch IS NOT NULL) AS space_t2_deactivated
FROM (SELECT *, coalesce(CASE WHEN seller_type IS NOT NULL THEN sku_id END, '') AS typed_id FROM sku_typed_rows)
GROUP BY product_space
