SELECT 'sku_cleaning_job' AS stage, count(*) AS n_rows, count(DISTINCT sku_id) AS n_skus,
       coalesce(sum(attributes_complete), 0)::BIGINT AS control_total
FROM sku_cleaning_job
UNION ALL
SELECT 'order_cleaning_job' AS stage, count(*) AS n_rows, count(DISTINCT sku_id) AS n_skus,
       coalesce(sum(quantity), 0)::BIGINT AS control_total
FROM order_cleaning_job
UNION ALL
SELECT 'sku_order_merge_job' AS stage, count(*) AS n_rows, count(DISTINCT sku_id) AS n_skus,
       coalesce(sum(quantity), 0)::BIGINT AS control_total
FROM sku_order_merge_job
UNION ALL
SELECT 'balanced_panel_job' AS stage, count(*) AS n_rows, count(DISTINCT sku_id) AS n_skus,
       coalesce(sum(units_sold), 0)::BIGINT AS control_total
FROM balanced_panel_job
UNION ALL
SELECT 'click_panel_job' AS stage, count(*) AS n_rows, count(DISTINCT sku_id) AS n_skus,
       coalesce(sum(n_clicks), 0)::BIGINT AS control_total
FROM click_panel_job
