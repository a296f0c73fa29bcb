-- The AUC by the rank-sum formula, with tied scores sharing their mean rank.
WITH placed AS (
    SELECT *, sum(is_increase) OVER whole AS p, sum(1 - is_increase) OVER whole AS n,
           sum(is_increase) OVER from_top * n - sum(1 - is_increase) OVER from_top * p AS gap,
           rank() OVER from_top + count(*) OVER from_top AS double_rank
    FROM ${labelled_scores}
    WINDOW whole AS (PARTITION BY model_name, date_of_data),
           from_top AS (PARTITION BY model_name, date_of_data ORDER BY score DESC))
SELECT model_name, date_of_data, p::BIGINT AS n_positive, n::BIGINT AS n_negative,
       last(score ORDER BY gap, score) FILTER (gap > 0) AS cutoff, max(gap) / nullif(p * n, 0) AS ks,
       (sum(double_rank * (1 - is_increase)) - n * (n + 1)) / nullif(2 * p * n, 0) AS auc
FROM placed
GROUP BY model_name, date_of_data, p, n
