SELECT
    sku_id,
    ntile(10) OVER (PARTITION BY product_space ORDER BY total_orders, sku_id NULLS LAST, day_of_month)::INTEGER
        AS order_decile_space,
    ntile(10) OVER (PARTITION BY brand_id ORDER BY total_orders, sku_id NULLS LAST, day_of_month)::INTEGER
        AS order_decile_brand,
    ntile(10) OVER (ORDER BY total_orders, sku_id NULLS LAST, day_of_month)::INTEGER
        AS order_decile_overall,
    ntile(10) OVER (PARTITION BY product_space ORDER BY total_clicks, sku_id NULLS LAST, day_of_month)::INTEGER
        AS click_decile_space,
    ntile(10) OVER (PARTITION BY brand_id ORDER BY total_clicks, sku_id NULLS LAST, day_of_month)::INTEGER
        AS click_decile_brand,
    ntile(10) OVER (ORDER BY total_clicks, sku_id NULLS LAST, day_of_month)::INTEGER
        AS click_decile_overall
FROM click_panel_job
JOIN space_demand_totals USING (product_space)
WHERE seller_type = 2
QUALIFY day_of_month = 1
