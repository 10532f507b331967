SELECT
    brand_id, seller_type, after_brand_entry,
    count(*) AS n_order_rows,
    count(DISTINCT coalesce(user_id, '')) AS n_buyers,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(quantity * final_unit_price), 0) AS revenue
FROM sku_order_merge_job
WHERE brand_entry_epoch IS NOT NULL AND request_epoch IS NOT NULL
GROUP BY brand_id, seller_type, after_brand_entry
