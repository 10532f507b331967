WITH cleaned AS (
    SELECT
        line_id, seller_type,
        CASE WHEN trim(sku_id, ' ' || chr(9)) NOT IN ('', 'NA', '-') THEN trim(sku_id, ' ' || chr(9)) END AS sku_id,
        CASE WHEN trim(brand_id, ' ' || chr(9)) NOT IN ('', 'NA', '-') THEN trim(brand_id, ' ' || chr(9)) END AS brand_id,
        CASE WHEN trim(attribute1, ' ' || chr(9)) NOT IN ('', 'NA', '-') THEN trim(attribute1, ' ' || chr(9)) END AS attribute1,
        CASE WHEN trim(attribute2, ' ' || chr(9)) NOT IN ('', 'NA', '-') THEN trim(attribute2, ' ' || chr(9)) END AS attribute2,
        CASE WHEN trim(activate_date, ' ' || chr(9)) NOT IN ('', 'NA', '-') THEN trim(activate_date, ' ' || chr(9)) END AS activate_date,
        CASE WHEN trim(deactivate_date, ' ' || chr(9)) NOT IN ('', 'NA', '-') THEN trim(deactivate_date, ' ' || chr(9)) END AS deactivate_date
    FROM sku_csv_ingest
), typed AS (
    SELECT
        line_id, sku_id, seller_type, brand_id,
        CASE WHEN regexp_full_match(attribute1, '-?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(split_part(attribute1, '.', 1) AS INTEGER) END AS attribute1,
        CASE WHEN regexp_full_match(attribute2, '-?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(split_part(attribute2, '.', 1) AS INTEGER) END AS attribute2,
        CASE WHEN regexp_full_match(activate_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND activate_date >= '0001'
             THEN CAST(epoch(TRY_CAST(activate_date AS DATE)) AS BIGINT) END AS activate_epoch,
        CASE WHEN regexp_full_match(deactivate_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND deactivate_date >= '0001'
             THEN CAST(epoch(TRY_CAST(deactivate_date AS DATE)) AS BIGINT) END AS deactivate_epoch
    FROM cleaned
), winners AS (
    SELECT
        * EXCLUDE (line_id),
        coalesce(brand_id, 'NA') || '_' || coalesce(attribute1::VARCHAR, 'NA') || '_' || coalesce(attribute2::VARCHAR, 'NA')
            AS product_space,
        CASE WHEN sku_id IN (SELECT sku_id FROM sku_typed_rows) THEN 'replaced' ELSE 'added' END AS row_origin
    FROM typed
    WHERE sku_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY line_id DESC) = 1
), catalogue AS (
    SELECT * FROM winners
    UNION ALL
    SELECT * EXCLUDE (attributes_complete, one_attribute_missing), 'kept'
    FROM sku_typed_rows t
    WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.sku_id = t.sku_id)
)
SELECT
    *,
    CASE WHEN count(activate_epoch) FILTER (seller_type = 1) OVER in_space > 0 THEN 1
         WHEN count(activate_epoch) FILTER (seller_type IS NULL) OVER in_space = 0 THEN 0 END AS space_entered,
    count(DISTINCT coalesce(sku_id, '')) OVER in_space AS space_skus,
    CASE WHEN count(activate_epoch) FILTER (seller_type = 1) OVER in_brand > 0 THEN 1
         WHEN count(activate_epoch) FILTER (seller_type IS NULL) OVER in_brand = 0 THEN 0 END AS brand_entered,
    count(DISTINCT coalesce(sku_id, '')) OVER in_brand AS brand_skus
FROM catalogue
WINDOW in_space AS (PARTITION BY product_space), in_brand AS (PARTITION BY brand_id)
