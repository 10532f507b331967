WITH controls AS (
    SELECT day_of_month, avg(units_sold) AS units, avg(n_clicks) AS clicks
    FROM click_panel_job
    WHERE seller_type = 2 AND space_entered = 0
    GROUP BY day_of_month
)
SELECT
    day_of_month - space_entry_day AS days_since_entry,
    count(*) AS n_skus,
    count(*) FILTER (day_of_month = day(make_timestamp(deactivate_epoch * 1000000))) AS n_exits,
    avg(units_sold) AS mean_units,
    avg(n_clicks) AS mean_clicks,
    avg(units) AS control_units,
    avg(clicks) AS control_clicks
FROM click_panel_job
LEFT JOIN controls USING (day_of_month)
WHERE seller_type = 2 AND space_entry_day IS NOT NULL
GROUP BY days_since_entry
