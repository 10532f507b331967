WITH entries AS (
    SELECT product_space, min(activate_epoch) AS entry_epoch, count(*) AS n_entrants
    FROM sku_master
    WHERE attributes_complete = 1 AND seller_type = 1
    GROUP BY product_space
    HAVING bool_and(activate_epoch IS NOT NULL)
)
SELECT
    product_space, entry_epoch, n_entrants,
    count(*) AS n_incumbents,
    count(deactivate_epoch) AS n_incumbent_exits,
    avg((deactivate_epoch - entry_epoch) / 86400) AS mean_days_to_exit
FROM entries
JOIN sku_master USING (product_space)
WHERE seller_type = 2
  AND (activate_epoch IS NULL OR activate_epoch < entry_epoch)
  AND (deactivate_epoch IS NULL OR deactivate_epoch >= entry_epoch)
GROUP BY product_space, entry_epoch, n_entrants
