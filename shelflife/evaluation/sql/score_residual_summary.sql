SELECT
    workflow, config,
    count(*) AS n_rows,
    avg(y) AS exit_rate,
    min(p_exited) AS min_p, avg(p_exited) AS mean_p, max(p_exited) AS max_p,
    min(y - p_exited) AS min_residual, avg(y - p_exited) AS mean_residual, max(y - p_exited) AS max_residual
FROM usable_scores
GROUP BY workflow, config
