SELECT p.*, coalesce(c.n_clicks, 0) AS n_clicks, coalesce(c.n_clickers, 0) AS n_clickers
FROM balanced_panel_job p
LEFT JOIN click_daily c ON c.sku_id IS NOT DISTINCT FROM p.sku_id AND c.day_of_month = p.day_of_month
