SELECT * FROM dummy_encoding QUALIFY bool_and(feature_value IS NOT NULL) OVER (PARTITION BY sku_id)
