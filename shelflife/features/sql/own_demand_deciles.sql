WITH own AS (
    SELECT sku_id, product_space, brand_id, sum(units_sold)::BIGINT AS own_units, sum(n_clicks)::BIGINT AS own_clicks
    FROM click_panel_job
    WHERE seller_type = 2
    GROUP BY sku_id, product_space, brand_id
)
SELECT
    sku_id, own_units, own_clicks,
    ntile(10) OVER (PARTITION BY product_space ORDER BY own_units, sku_id NULLS LAST)::INTEGER
        AS own_order_decile_space,
    ntile(10) OVER (PARTITION BY brand_id ORDER BY own_units, sku_id NULLS LAST)::INTEGER
        AS own_order_decile_brand,
    ntile(10) OVER (ORDER BY own_units, sku_id NULLS LAST)::INTEGER
        AS own_order_decile_overall,
    ntile(10) OVER (PARTITION BY product_space ORDER BY own_clicks, sku_id NULLS LAST)::INTEGER
        AS own_click_decile_space,
    ntile(10) OVER (PARTITION BY brand_id ORDER BY own_clicks, sku_id NULLS LAST)::INTEGER
        AS own_click_decile_brand,
    ntile(10) OVER (ORDER BY own_clicks, sku_id NULLS LAST)::INTEGER
        AS own_click_decile_overall
FROM own
