SELECT
    line_id,
    fields[1] AS sku_id,
    fields[2] AS user_id,
    fields[3] AS request_time,
    fields[4] AS channel,
    fields[5] AS referrer
FROM split_csv_lines
WHERE feed = 'click' AND problem IS NULL
