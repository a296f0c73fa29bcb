SELECT DISTINCT model_name, score AS threshold,
       (sum(is_increase) OVER from_top)::BIGINT AS tp, (sum(1 - is_increase) OVER from_top)::BIGINT AS fp,
       tp / nullif(sum(is_increase) OVER whole, 0) AS tpr, fp / nullif(sum(1 - is_increase) OVER whole, 0) AS fpr
FROM ${labelled_scores}
WINDOW whole AS (PARTITION BY model_name), from_top AS (PARTITION BY model_name ORDER BY score DESC)
