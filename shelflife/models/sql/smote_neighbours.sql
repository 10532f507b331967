WITH points AS (
    SELECT v.sku_id, list(feature_value ORDER BY feature) AS point
    FROM complete_feature_values v
    JOIN exit_labels l ON l.sku_id IS NOT DISTINCT FROM v.sku_id
    WHERE l.exited = (SELECT exited FROM exit_class_balance ORDER BY n_complete, exited DESC LIMIT 1)
    GROUP BY v.sku_id
), pairs AS (
    SELECT a.sku_id, b.sku_id AS neighbour_id, round(list_distance(a.point, b.point) ** 2)::BIGINT AS squared_distance
    FROM points a
    JOIN points b ON a.sku_id IS DISTINCT FROM b.sku_id
)
SELECT
    sku_id,
    row_number() OVER (PARTITION BY sku_id ORDER BY squared_distance, neighbour_id NULLS LAST)::INTEGER AS neighbour_no,
    neighbour_id, squared_distance
FROM pairs
QUALIFY neighbour_no <= 5
