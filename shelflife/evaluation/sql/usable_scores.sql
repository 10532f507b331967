SELECT *, (truth = 'exited')::INTEGER AS y, CASE WHEN p_exited > 0.5 THEN 'exited' ELSE 'active' END AS predicted
FROM past_scores
WHERE truth IN ('active', 'exited') AND p_exited BETWEEN 0 AND 1 AND NOT isnan(p_exited)
