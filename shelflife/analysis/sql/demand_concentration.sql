WITH skus AS (
    SELECT sku_id, seller_type, sum(units_sold) AS units, sum(n_clicks) AS clicks
    FROM click_panel_job
    GROUP BY sku_id, seller_type
), tiled AS (
    SELECT *, ntile(100) OVER (ORDER BY units DESC, clicks DESC, sku_id NULLS LAST)::INTEGER AS tile_no FROM skus
)
SELECT
    tile_no,
    count(*) AS n_skus,
    count(*) FILTER (seller_type = 1) AS n_first_party,
    sum(units)::BIGINT AS total_units,
    sum(clicks)::BIGINT AS total_clicks,
    sum(sum(units)) OVER (ORDER BY tile_no) / nullif(sum(sum(units)) OVER (), 0) AS cumulative_unit_share
FROM tiled
GROUP BY tile_no
