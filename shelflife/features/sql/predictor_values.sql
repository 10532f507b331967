WITH as_text AS (
    SELECT COLUMNS(* EXCLUDE (brand_id, product_space, space_t2_activated, brand_entered, brand_skus))::VARCHAR
    FROM exit_feature_job
)
SELECT * FROM as_text UNPIVOT INCLUDE NULLS (predictor_value FOR predictor IN (COLUMNS(* EXCLUDE (sku_id, exited))))
