WITH cleaned AS (
    SELECT
        CASE WHEN trim(order_id, ' ' || chr(9)) NOT IN ('', 'NA', '-', 'U') THEN trim(order_id, ' ' || chr(9)) END AS order_id,
        CASE WHEN trim(user_id, ' ' || chr(9)) NOT IN ('', 'NA', '-', 'U') THEN trim(user_id, ' ' || chr(9)) END AS user_id,
        CASE WHEN trim(sku_id, ' ' || chr(9)) NOT IN ('', 'NA', '-', 'U') THEN trim(sku_id, ' ' || chr(9)) END AS sku_id,
        nullif(seller_type, -1) AS seller_type,
        nullif(quantity, -1) AS quantity,
        CASE WHEN isfinite(final_unit_price) THEN nullif(final_unit_price, -1) END AS final_unit_price,
        CASE WHEN trim(buyer_note, ' ' || chr(9)) NOT IN ('', 'NA', '-', 'U') THEN trim(buyer_note, ' ' || chr(9)) END AS buyer_note,
        load_date,
        CASE WHEN regexp_full_match(trim(order_time, ' ' || chr(9)),
                                    '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?')
                  AND trim(order_time, ' ' || chr(9)) >= '0001'
             THEN TRY_CAST(left(trim(order_time, ' ' || chr(9)), 19) AS TIMESTAMP) END AS request_time
    FROM order_raw
)
SELECT
    *,
    epoch(request_time)::BIGINT AS request_epoch,
    (dayofweek(request_time) + 1)::INTEGER AS day_of_week,
    day(request_time)::INTEGER AS day_of_month,
    hour(request_time)::INTEGER AS hour_of_day,
    'order' AS action_kind,
    count(*) OVER sku_day AS day_order_rows,
    count(DISTINCT coalesce(user_id, '')) OVER sku_day AS day_buyers
FROM cleaned
WINDOW sku_day AS (PARTITION BY sku_id, day(request_time))
