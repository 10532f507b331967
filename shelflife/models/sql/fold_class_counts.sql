WITH dealt AS (
    SELECT exited, (unnest(range(count(*) * 4 // 5)) % 5 + 1)::INTEGER AS fold FROM exit_labels GROUP BY exited
)
SELECT
    fold,
    count(*) AS n_held_out,
    count(*) FILTER (exited = 'exited') AS n_held_out_exited,
    (SELECT count(*) FROM dealt) - n_held_out AS n_fitted,
    (SELECT count(*) FROM dealt WHERE exited = 'exited') - n_held_out_exited AS n_fitted_exited
FROM dealt
GROUP BY fold
