SELECT
    sku_id,
    CASE WHEN deactivate_epoch IS NULL THEN 'active' ELSE 'exited' END AS exited,
    coalesce(attribute1::VARCHAR, 'Missing') AS attribute1,
    coalesce(attribute2::VARCHAR, 'Missing') AS attribute2,
    day(make_timestamp(activate_epoch * 1000000))::INTEGER AS activate_day,
    day(make_timestamp(deactivate_epoch * 1000000))::INTEGER AS deactivate_day
FROM sku_master
WHERE seller_type = 2
