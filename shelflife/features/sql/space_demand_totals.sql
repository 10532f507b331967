SELECT
    product_space,
    count(DISTINCT coalesce(sku_id, '')) AS n_skus,
    sum(units_sold)::BIGINT AS total_orders,
    sum(n_clicks)::BIGINT AS total_clicks
FROM click_panel_job
WHERE seller_type = 2
GROUP BY product_space
