WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (sku_id, brand_id, product_space, space_class))::DOUBLE FROM click_panel_job
)
SELECT
    column_name,
    count(x) AS n_values,
    count(*) - count(x) AS n_null,
    min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1,
    quantile_cont(x, 0.5) AS q2,
    avg(x) AS mean_value,
    quantile_cont(x, 0.75) AS q3,
    max(x) AS max_value
FROM numbers UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
