SELECT
    sku_id, day_of_month,
    count(*) AS n_order_rows,
    count(DISTINCT coalesce(user_id, '')) AS n_buyers,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    avg(final_unit_price) AS mean_price
FROM order_cleaning_job
GROUP BY sku_id, day_of_month
