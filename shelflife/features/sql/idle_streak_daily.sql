WITH flagged AS (
    SELECT
        sku_id, day_of_month,
        units_sold > 0 OR n_clickers > 0 AS is_interacting,
        NOT is_interacting AND day_of_month <= coalesce(day(make_timestamp(deactivate_epoch * 1000000)), 31) AS is_idle
    FROM click_panel_job
    WHERE seller_type = 2
), streaks AS (
    SELECT
        sku_id, day_of_month, is_interacting,
        day_of_month - max(CASE WHEN is_idle THEN 0 ELSE day_of_month END) OVER (PARTITION BY sku_id ORDER BY day_of_month)
            AS idle_streak
    FROM flagged
)
SELECT *, max(idle_streak) OVER (PARTITION BY sku_id) AS max_idle_streak FROM streaks
