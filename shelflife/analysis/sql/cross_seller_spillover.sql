WITH skus AS (
    SELECT sku_id, seller_type, product_space
    FROM sku_master
    WHERE sku_id IS NOT NULL AND attributes_complete = 1 AND seller_type IN (1, 2)
    QUALIFY count(DISTINCT seller_type) OVER (PARTITION BY product_space) = 2
), viewers AS (
    SELECT product_space, seller_type AS viewed_type, user_id, min(request_time) AS first_view
    FROM click_cleaning JOIN skus USING (sku_id)
    WHERE user_id IS NOT NULL AND request_time IS NOT NULL
    GROUP BY ALL
), purchases AS (
    SELECT product_space, seller_type, user_id, request_time FROM order_cleaning_job JOIN skus USING (sku_id, seller_type)
), journeys AS (
    SELECT
        v.product_space, viewed_type, v.user_id,
        bool_or(seller_type = viewed_type) AS same, bool_or(seller_type != viewed_type) AS other
    FROM viewers v
    LEFT JOIN purchases p ON p.product_space = v.product_space AND p.user_id = v.user_id AND request_time >= first_view
    GROUP BY ALL
)
SELECT
    product_space, viewed_type,
    count(user_id) AS n_viewers,
    count(*) FILTER (same) AS n_bought_same,
    count(*) FILTER (other) AS n_bought_other,
    count(*) FILTER (same AND other) AS n_bought_both,
    n_bought_other / nullif(n_viewers, 0) AS cross_rate
FROM (SELECT DISTINCT product_space, seller_type AS viewed_type FROM skus)
LEFT JOIN journeys USING (product_space, viewed_type)
GROUP BY product_space, viewed_type
