WITH judged AS (
    SELECT
        a.action_kind, a.sku_id,
        CASE WHEN m.product_space IS NULL THEN
                 CASE WHEN a.sku_id IS NULL THEN 'missing_sku' WHEN c.n_rows > 0 THEN 'conflicting_sku' ELSE 'unknown_sku' END
             WHEN a.action_kind = 'order' AND a.seller_type IS DISTINCT FROM m.seller_type THEN 'type_mismatch'
             WHEN a.request_time IS NULL THEN 'no_time'
             ELSE 'counted' END AS outcome
    FROM logged_actions a
    LEFT JOIN sku_master m ON m.sku_id IS NOT DISTINCT FROM a.sku_id
    LEFT JOIN sku_conflicts c ON c.sku_id IS NOT DISTINCT FROM a.sku_id
)
SELECT
    action_kind, outcome,
    count(*) AS n_rows,
    count(DISTINCT sku_id) AS n_skus,
    count(*) / sum(count(*)) OVER (PARTITION BY action_kind) AS row_share
FROM judged
GROUP BY action_kind, outcome
