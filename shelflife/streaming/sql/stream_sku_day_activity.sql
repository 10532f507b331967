SELECT
    sku_id, day_of_month,
    count(*) FILTER (action_kind = 'click') AS n_clicks,
    count(*) FILTER (action_kind = 'order') AS n_order_rows,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    avg(final_unit_price) AS mean_price,
    max(request_time) AS last_activity
FROM logged_actions
WHERE sku_id IS NOT NULL AND request_time IS NOT NULL
GROUP BY sku_id, day_of_month
