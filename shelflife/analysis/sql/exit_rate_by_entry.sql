SELECT
    space_entered, brand_entered, attributes_complete,
    count(*) AS n_skus,
    count(DISTINCT product_space) AS n_spaces,
    count(deactivate_epoch) AS n_exited,
    n_exited / n_skus AS exit_rate,
    exit_rate / nullif((SELECT avg((deactivate_epoch IS NOT NULL)::INTEGER) FROM sku_master WHERE seller_type = 2), 0) AS lift
FROM sku_master
WHERE seller_type = 2
GROUP BY space_entered, brand_entered, attributes_complete
