SELECT
    sku_id,
    ntile(10) OVER (PARTITION BY product_space ORDER BY round(unit_price, 6), sku_id NULLS LAST, day_of_month)::INTEGER
        AS price_decile_space,
    ntile(10) OVER (PARTITION BY brand_id ORDER BY round(unit_price, 6), sku_id NULLS LAST, day_of_month)::INTEGER
        AS price_decile_brand,
    ntile(10) OVER (ORDER BY round(unit_price, 6), sku_id NULLS LAST, day_of_month)::INTEGER
        AS price_decile_overall
FROM balanced_panel_job
WHERE seller_type = 2 AND unit_price IS NOT NULL
QUALIFY day_of_month = 1
