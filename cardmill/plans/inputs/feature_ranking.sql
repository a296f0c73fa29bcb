-- The AUC by the rank-sum formula, with tied values sharing their mean rank.
WITH placed AS (
    SELECT feature, is_increase, rank() OVER rising + count(*) OVER rising AS double_rank,
           sum(is_increase) OVER whole AS p, sum(1 - is_increase) OVER whole AS n,
           sum(is_increase) OVER rising AS p_up_to, sum(1 - is_increase) OVER rising AS n_up_to
    FROM ${filled_training_values}
    WINDOW whole AS (PARTITION BY feature), rising AS (PARTITION BY feature ORDER BY coalesce(filled, 0))),
measured AS (
    SELECT feature, sum(double_rank * is_increase) - p * (p + 1) AS double_wins, p * n AS pairs,
           max(abs(p_up_to / p - n_up_to / n)) AS ks
    FROM placed WHERE p > 0 AND n > 0 GROUP BY feature, p, n)
SELECT feature, double_wins / pairs / 2 AS auc, greatest(auc, 1 - auc) AS strength, ks,
       (row_number() OVER (ORDER BY abs(double_wins - pairs) DESC, feature))::INT AS feature_rank
FROM ${input_names} LEFT JOIN measured USING (feature)
