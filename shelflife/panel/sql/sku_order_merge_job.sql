WITH pairs AS (
    SELECT
        s.sku_id, s.seller_type, brand_id, product_space, space_entry_epoch, brand_entry_epoch,
        order_id, user_id, request_epoch, day_of_month, quantity, final_unit_price,
        coalesce(sum(quantity) OVER (PARTITION BY s.sku_id, day_of_month), 0)::BIGINT AS units_sold
    FROM sku_cleaning_job s
    LEFT JOIN order_cleaning_job o
        ON o.sku_id IS NOT DISTINCT FROM s.sku_id AND o.seller_type IS NOT DISTINCT FROM s.seller_type
    WHERE NOT EXISTS (SELECT 1 FROM sku_conflicts c WHERE c.sku_id IS NOT DISTINCT FROM s.sku_id)
)
SELECT
    *,
    CASE WHEN units_sold >= 0 THEN ln(1 + units_sold) END AS log_units_sold,
    avg(final_unit_price) OVER (PARTITION BY sku_id, day_of_month) AS day_price,
    (space_entry_epoch IS NOT NULL AND request_epoch >= space_entry_epoch)::INTEGER AS after_entry,
    (brand_entry_epoch IS NOT NULL AND request_epoch >= brand_entry_epoch)::INTEGER AS after_brand_entry
FROM pairs
