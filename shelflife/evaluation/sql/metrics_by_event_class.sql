WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM usable_scores
    WINDOW by_score AS (PARTITION BY workflow, config ORDER BY p_exited)
), wide AS (
    SELECT
        workflow, config, event_class,
        count(*) FILTER (truth = event_class AND predicted = event_class) AS tp,
        count(*) FILTER (truth = event_class) AS positives,
        count(*) FILTER (predicted = event_class) AS flagged,
        avg((truth = predicted)::INTEGER) AS accuracy,
        tp / nullif(flagged, 0) AS "precision",
        tp / nullif(positives, 0) AS recall,
        CASE WHEN flagged > 0 AND positives > 0 THEN 2 * tp / (flagged + positives) END AS f1,
        (sum(mid_rank) FILTER (truth = event_class) - positives * (positives + 1) / 2)
            / nullif(positives * (count(*) - positives), 0) AS roc_auc
    FROM (SELECT *, unnest(['exited', 'active']) AS event_class FROM ranked)
    GROUP BY workflow, config, event_class
)
SELECT workflow, config, event_class, accuracy, "precision" AS precision_score, recall AS recall_score, f1, roc_auc
FROM wide
