WITH raw_values AS (
    SELECT 'sku_raw' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM sku_raw) UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_raw', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM order_raw) UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'click_raw', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM click_raw) UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT
        table_name, column_name,
        count(*) AS n_rows,
        count(*) - count(stored) AS n_null,
        count(*) FILTER (
            trim(stored, ' ' || chr(9)) IN ('', 'NA', '-')
            OR table_name <> 'sku_raw' AND trim(stored, ' ' || chr(9)) = 'U'
            OR table_name = 'order_raw' AND column_name IN ('seller_type', 'quantity', 'final_unit_price')
                AND (TRY_CAST(stored AS DOUBLE) = -1 OR NOT isfinite(TRY_CAST(stored AS DOUBLE)))
        ) AS n_placeholder
    FROM raw_values
    WHERE column_name <> 'load_date'
    GROUP BY table_name, column_name
), parsed (column_name, n_parsed) AS (
    SELECT 'attribute1', count(attribute1) FROM sku_typed_rows
    UNION ALL SELECT 'attribute2', count(attribute2) FROM sku_typed_rows
    UNION ALL SELECT 'activate_date', count(activate_epoch) FROM sku_typed_rows
    UNION ALL SELECT 'deactivate_date', count(deactivate_epoch) FROM sku_typed_rows
    UNION ALL SELECT 'order_time', count(request_time) FROM order_cleaning_job
    UNION ALL SELECT 'request_time', count(request_time) FROM click_cleaning
)
SELECT
    counted.*,
    coalesce(n_rows - n_null - n_placeholder - n_parsed, 0) AS n_unreadable,
    coalesce(n_parsed, n_rows - n_null - n_placeholder) AS n_usable
FROM counted
LEFT JOIN parsed USING (column_name)
