SELECT sku_id, min(COLUMNS(* EXCLUDE (sku_id, one_attribute_missing, brand_entry_epoch)))
FROM sku_cleaning_job s
WHERE NOT EXISTS (SELECT 1 FROM sku_conflicts c WHERE c.sku_id IS NOT DISTINCT FROM s.sku_id)
GROUP BY sku_id
