SELECT
    sku_id,
    count(*) AS n_rows,
    count(DISTINCT coalesce(seller_type::VARCHAR, '')) > 1 AS multiple_seller_type,
    count(DISTINCT coalesce(brand_id::VARCHAR, '')) > 1 AS multiple_brand_id,
    count(DISTINCT coalesce(attribute1::VARCHAR, '')) > 1 AS multiple_attribute1,
    count(DISTINCT coalesce(attribute2::VARCHAR, '')) > 1 AS multiple_attribute2,
    count(DISTINCT coalesce(product_space::VARCHAR, '')) > 1 AS multiple_product_space
FROM sku_typed_rows
GROUP BY sku_id
HAVING multiple_seller_type OR multiple_brand_id OR multiple_attribute1 OR multiple_attribute2 OR multiple_product_space
