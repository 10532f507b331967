SELECT
    sku_id,
    (count(*) FILTER (is_interacting))::INTEGER AS n_interacting_days,
    max(day_of_month) FILTER (is_interacting) AS last_interacting_day,
    max(idle_streak) AS max_idle_streak
FROM idle_streak_daily
GROUP BY sku_id
