SELECT * FROM score_history WHERE isfinite(score) AND is_increase IN (0, 1)
