WITH best AS (
    SELECT
        workflow, config,
        max(mean_score) FILTER (metric = 'f1') AS mean_f1,
        max(mean_score) FILTER (metric = 'recall') AS mean_recall,
        max(mean_score) FILTER (metric = 'roc_auc') AS mean_roc_auc
    FROM cv_metric_summary
    GROUP BY workflow, config
    HAVING mean_f1 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY workflow ORDER BY round(mean_f1, 9) DESC, config) = 1
)
SELECT *, row_number() OVER (ORDER BY round(mean_f1, 9) DESC, workflow) = 1 AS is_winner FROM best
