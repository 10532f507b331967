SELECT
    workflow, config,
    least(floor(p_exited * 10) + 1, 10)::INTEGER AS band_no,
    count(*) AS n_rows,
    avg(p_exited) AS mean_p,
    avg(y) AS exit_rate
FROM usable_scores
GROUP BY workflow, config, band_no
