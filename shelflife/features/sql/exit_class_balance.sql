WITH skus AS (
    SELECT sku_id, exited, count(predictor_value) = 20 AS is_complete FROM predictor_values GROUP BY sku_id, exited
), counted AS (
    SELECT exited, count(is_complete) AS n_skus, count(*) FILTER (is_complete) AS n_complete
    FROM (VALUES ('active'), ('exited')) classes (exited)
    LEFT JOIN skus USING (exited)
    GROUP BY exited
)
SELECT
    *,
    n_skus / nullif(sum(n_skus) OVER (), 0) AS class_share,
    n_complete / nullif(sum(n_complete) OVER (), 0) AS complete_share
FROM counted
