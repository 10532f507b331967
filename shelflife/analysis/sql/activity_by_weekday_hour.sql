SELECT
    action_kind, day_of_week, hour_of_day,
    count(*) AS n_rows,
    count(DISTINCT coalesce(user_id, '')) AS n_users,
    count(DISTINCT coalesce(sku_id, '')) AS n_skus,
    count(*) / sum(count(*)) OVER (PARTITION BY action_kind) AS row_share
FROM logged_actions
GROUP BY action_kind, day_of_week, hour_of_day
