SELECT
    workflow, config, metric,
    count(score) AS n_folds,
    avg(score) AS mean_score,
    stddev_samp(score) / sqrt(nullif(count(score), 0)) AS std_err
FROM fold_metrics
GROUP BY workflow, config, metric
