SELECT sku_id, day_of_month, units_sold, unit_price, n_clicks, n_clickers FROM click_panel_job
