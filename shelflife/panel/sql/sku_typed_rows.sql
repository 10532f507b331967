WITH cleaned AS (
    SELECT
        seller_type,
        CASE WHEN trim(sku_id, ' ' || chr(9)) NOT IN ('', 'NA', '-') THEN trim(sku_id, ' ' || chr(9)) END AS sku_id,
        CASE WHEN trim(brand_id, ' ' || chr(9)) NOT IN ('', 'NA', '-') THEN trim(brand_id, ' ' || chr(9)) END AS brand_id,
        CASE WHEN trim(attribute1, ' ' || chr(9)) NOT IN ('', 'NA', '-') THEN trim(attribute1, ' ' || chr(9)) END AS attribute1,
        CASE WHEN trim(attribute2, ' ' || chr(9)) NOT IN ('', 'NA', '-') THEN trim(attribute2, ' ' || chr(9)) END AS attribute2,
        CASE WHEN trim(activate_date, ' ' || chr(9)) NOT IN ('', 'NA', '-') THEN trim(activate_date, ' ' || chr(9)) END AS activate_date,
        CASE WHEN trim(deactivate_date, ' ' || chr(9)) NOT IN ('', 'NA', '-') THEN trim(deactivate_date, ' ' || chr(9)) END AS deactivate_date
    FROM sku_raw
), typed AS (
    SELECT
        sku_id, seller_type, brand_id,
        CASE WHEN regexp_full_match(attribute1, '-?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(split_part(attribute1, '.', 1) AS INTEGER) END AS attribute1,
        CASE WHEN regexp_full_match(attribute2, '-?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(split_part(attribute2, '.', 1) AS INTEGER) END AS attribute2,
        CASE WHEN regexp_full_match(activate_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND activate_date >= '0001'
             THEN CAST(epoch(TRY_CAST(activate_date AS DATE)) AS BIGINT) END AS activate_epoch,
        CASE WHEN regexp_full_match(deactivate_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND deactivate_date >= '0001'
             THEN CAST(epoch(TRY_CAST(deactivate_date AS DATE)) AS BIGINT) END AS deactivate_epoch
    FROM cleaned
)
SELECT
    *,
    coalesce(brand_id, 'NA') || '_' || coalesce(attribute1::VARCHAR, 'NA') || '_' || coalesce(attribute2::VARCHAR, 'NA')
        AS product_space,
    (brand_id IS NOT NULL AND attribute1 IS NOT NULL AND attribute2 IS NOT NULL)::INTEGER AS attributes_complete,
    ((attribute1 IS NULL) <> (attribute2 IS NULL))::INTEGER AS one_attribute_missing
FROM typed
