WITH cleaned AS (
    SELECT
        CASE WHEN trim(sku_id, ' ' || chr(9)) NOT IN ('', 'NA', '-', 'U') THEN trim(sku_id, ' ' || chr(9)) END AS sku_id,
        CASE WHEN trim(user_id, ' ' || chr(9)) NOT IN ('', 'NA', '-', 'U') THEN trim(user_id, ' ' || chr(9)) END AS user_id,
        CASE WHEN trim(channel, ' ' || chr(9)) NOT IN ('', 'NA', '-', 'U') THEN trim(channel, ' ' || chr(9)) END AS channel,
        CASE WHEN trim(referrer, ' ' || chr(9)) NOT IN ('', 'NA', '-', 'U') THEN trim(referrer, ' ' || chr(9)) END AS referrer,
        load_date,
        CASE WHEN regexp_full_match(trim(request_time, ' ' || chr(9)),
                                    '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?')
                  AND trim(request_time, ' ' || chr(9)) >= '0001'
             THEN TRY_CAST(left(trim(request_time, ' ' || chr(9)), 19) AS TIMESTAMP) END AS request_time
    FROM click_raw
)
SELECT
    *,
    epoch(request_time)::BIGINT AS request_epoch,
    (dayofweek(request_time) + 1)::INTEGER AS day_of_week,
    day(request_time)::INTEGER AS day_of_month,
    hour(request_time)::INTEGER AS hour_of_day,
    'click' AS action_kind
FROM cleaned
