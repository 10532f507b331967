WITH at_risk AS (
    SELECT * FROM listed_days WHERE coalesce(day_epoch <= deactivate_epoch, true)
), days AS (
    SELECT
        after_entry, day_of_month,
        count(*) AS n_at_risk,
        count(*) FILTER (day_epoch = deactivate_epoch) AS n_exits,
        n_exits / n_at_risk AS hazard
    FROM at_risk
    GROUP BY after_entry, day_of_month
)
SELECT *, product(1 - hazard) OVER (PARTITION BY after_entry ORDER BY day_of_month) AS survival FROM days
