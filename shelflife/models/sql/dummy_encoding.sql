WITH levels AS (
    SELECT predictor, predictor_value AS level
    FROM predictor_values
    WHERE predictor IN ('attribute1', 'attribute2')
    GROUP BY predictor, predictor_value
    QUALIFY row_number() OVER (PARTITION BY predictor ORDER BY TRY_CAST(predictor_value AS INTEGER) NULLS LAST) > 1
)
SELECT sku_id, predictor AS feature, TRY_CAST(predictor_value AS DOUBLE) AS feature_value
FROM predictor_values
WHERE predictor NOT IN ('attribute1', 'attribute2')
UNION ALL
SELECT sku_id, predictor || '_' || level, (predictor_value = level)::DOUBLE
FROM predictor_values
JOIN levels USING (predictor)
