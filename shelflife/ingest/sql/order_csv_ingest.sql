SELECT
    line_id,
    fields[1] AS order_id,
    fields[2] AS user_id,
    fields[3] AS sku_id,
    fields[4] AS order_time,
    CASE WHEN regexp_full_match(fields[5], '-?[0-9]{1,9}') THEN fields[5]::INTEGER END AS seller_type,
    CASE WHEN regexp_full_match(fields[6], '-?[0-9]{1,9}') THEN fields[6]::INTEGER END AS quantity,
    CASE WHEN regexp_full_match(fields[7], '-?[0-9]{1,9}(\.[0-9]+)?') THEN fields[7]::DOUBLE END AS final_unit_price,
    fields[8] AS buyer_note
FROM split_csv_lines
WHERE feed = 'order' AND problem IS NULL
