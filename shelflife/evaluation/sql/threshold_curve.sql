WITH points AS (
    SELECT DISTINCT
        workflow, config, p_exited AS threshold,
        (sum(y) OVER from_top)::BIGINT AS tp,
        (sum(1 - y) OVER from_top)::BIGINT AS fp
    FROM usable_scores
    WINDOW from_top AS (PARTITION BY workflow, config ORDER BY p_exited DESC)
)
SELECT
    *,
    tp / nullif(max(tp) OVER (PARTITION BY workflow, config), 0) AS recall_score,
    fp / nullif(max(fp) OVER (PARTITION BY workflow, config), 0) AS false_alarm_rate,
    tp / (tp + fp) AS precision_score
FROM points
