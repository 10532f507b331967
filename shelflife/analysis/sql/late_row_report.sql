SELECT
    action_kind, load_date,
    count(*) AS n_rows,
    count(*) FILTER (request_time IS NULL) AS n_untimed,
    count(*) FILTER (delay > 0) AS n_late,
    (max(delay) FILTER (delay > 0))::INTEGER AS max_delay_days,
    count(DISTINCT (sku_id, request_time::DATE)) FILTER (delay > 0 AND sku_id IS NOT NULL) AS n_reopened
FROM (SELECT *, load_date - request_time::DATE AS delay FROM logged_actions)
GROUP BY action_kind, load_date
