SELECT
    sku_id, feature,
    CASE WHEN min(feature_value) OVER per_feature = max(feature_value) OVER per_feature THEN 0
         ELSE (feature_value - avg(feature_value) OVER per_feature) / stddev_samp(feature_value) OVER per_feature
    END AS scaled_value
FROM complete_feature_values
WINDOW per_feature AS (PARTITION BY feature)
