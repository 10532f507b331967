WITH skus AS (
    SELECT
        unnest(['all', CASE seller_type WHEN 1 THEN 'first_party' WHEN 2 THEN 'third_party' ELSE 'other' END]) AS seller_group,
        deactivate_epoch,
        (SELECT count(*) FROM order_cleaning_job o
         WHERE o.sku_id IS NOT DISTINCT FROM m.sku_id AND o.seller_type IS NOT DISTINCT FROM m.seller_type) AS order_rows,
        (SELECT count(*) FROM click_cleaning c WHERE c.sku_id IS NOT DISTINCT FROM m.sku_id) AS click_rows
    FROM sku_master m
)
SELECT
    seller_group,
    count(*) AS n_skus,
    count(*) FILTER (order_rows > 0) AS n_skus_ordered,
    count(deactivate_epoch) AS n_exited,
    sum(order_rows)::BIGINT AS n_orders,
    sum(click_rows)::BIGINT AS n_clicks,
    n_orders / n_skus AS mean_orders,
    n_exited / n_skus AS exit_rate
FROM skus
GROUP BY seller_group
