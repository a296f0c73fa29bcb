SELECT customer_id, date_of_data, model_name, score, scored_at, min(scored_at) OVER same_key AS first_scored_at
FROM score_history
WHERE isfinite(score)
WINDOW same_key AS (PARTITION BY customer_id, date_of_data, model_name)
QUALIFY row_number() OVER (same_key ORDER BY scored_at DESC, score DESC) = 1
