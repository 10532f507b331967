WITH best AS (
    SELECT *, round(mean_score, 9) * CASE metric WHEN 'brier' THEN -1 ELSE 1 END AS merit
    FROM cv_metric_summary
    QUALIFY merit = max(merit) OVER (PARTITION BY workflow, metric)
)
SELECT
    workflow, metric, config, mean_score,
    (SELECT 1 + count(DISTINCT o.workflow) FROM best o WHERE o.metric = b.metric AND o.merit > b.merit)::INTEGER
        AS workflow_rank
FROM best b
