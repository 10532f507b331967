SELECT
    product_space, day_of_month,
    coalesce(sum(units_sold) FILTER (seller_type = 1), 0)::BIGINT AS t1_units,
    coalesce(sum(units_sold) FILTER (seller_type = 2), 0)::BIGINT AS t2_units,
    coalesce(sum(n_clicks) FILTER (seller_type = 1), 0)::BIGINT AS t1_clicks,
    coalesce(sum(n_clicks) FILTER (seller_type = 2), 0)::BIGINT AS t2_clicks,
    t1_units / nullif(t1_units + t2_units, 0) AS t1_unit_share,
    t1_clicks / nullif(t1_clicks + t2_clicks, 0) AS t1_click_share
FROM click_panel_job
WHERE space_class = 'Combination'
GROUP BY product_space, day_of_month
