WITH observed AS (
    SELECT sku_id, day_of_month, max(day_price) AS price
    FROM sku_order_merge_job
    WHERE day_price IS NOT NULL
    GROUP BY sku_id, day_of_month
), grid AS (
    SELECT sku_id, unnest(range(1, 32))::INTEGER AS day_of_month FROM sku_master
), sources AS (
    SELECT
        g.sku_id, g.day_of_month,
        coalesce(max(o.day_of_month) FILTER (o.day_of_month <= g.day_of_month), min(o.day_of_month)) AS source_day
    FROM grid g
    LEFT JOIN observed o ON o.sku_id IS NOT DISTINCT FROM g.sku_id
    GROUP BY g.sku_id, g.day_of_month
)
SELECT
    s.sku_id, s.day_of_month, o.price AS unit_price,
    CASE sign(source_day - s.day_of_month) WHEN 0 THEN 'observed' WHEN -1 THEN 'earlier' WHEN 1 THEN 'later' ELSE 'none' END
        AS price_source,
    source_day
FROM sources s
LEFT JOIN observed o ON o.sku_id IS NOT DISTINCT FROM s.sku_id AND o.day_of_month = s.source_day
