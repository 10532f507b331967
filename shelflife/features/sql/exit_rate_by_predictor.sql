SELECT
    predictor, predictor_value,
    count(*) AS n_skus,
    count(*) FILTER (exited = 'exited') AS n_exited,
    n_exited / n_skus AS exit_rate
FROM predictor_values
GROUP BY predictor, predictor_value
