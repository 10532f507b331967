SELECT
    line_id,
    fields[1] AS sku_id,
    CASE WHEN regexp_full_match(fields[2], '-?[0-9]{1,9}') THEN fields[2]::INTEGER END AS seller_type,
    fields[3] AS brand_id,
    fields[4] AS attribute1,
    fields[5] AS attribute2,
    fields[6] AS activate_date,
    fields[7] AS deactivate_date
FROM split_csv_lines
WHERE feed = 'sku' AND problem IS NULL
