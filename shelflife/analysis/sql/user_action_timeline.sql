SELECT
    user_id,
    row_number() OVER steps AS step_no,
    request_time, action_kind, sku_id,
    request_epoch - lag(request_epoch) OVER steps AS gap_seconds
FROM logged_actions
WHERE user_id IS NOT NULL AND request_time IS NOT NULL
WINDOW steps AS (PARTITION BY user_id ORDER BY request_time, action_kind, sku_id NULLS LAST)
