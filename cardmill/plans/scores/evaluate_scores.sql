WITH weighed AS (
    SELECT model_name, weighted, cutoff, score, is_increase AS y, coalesce(score >= cutoff, false)::INT AS flagged,
           CASE WHEN NOT weighted THEN 1
                WHEN isfinite(sample_weight) AND sample_weight > 0 THEN sample_weight ELSE 0 END AS w
    FROM ${labelled_scores} JOIN ${model_cutoffs} USING (model_name), unnest([false, true]) kinds(weighted)),
cells AS (
    SELECT model_name, weighted, cutoff, sum(w * (1 - y) * (1 - flagged)) AS tn, sum(w * (1 - y) * flagged) AS fp,
           sum(w * y * (1 - flagged)) AS fn, sum(w * y * flagged) AS tp, sum(w * y * beaten) AS wins
    FROM (SELECT *, sum(w * (1 - y)) OVER (PARTITION BY model_name, weighted ORDER BY score)
                    - sum(w * (1 - y)) OVER (PARTITION BY model_name, weighted, score) / 2 AS beaten
          FROM weighed)
    GROUP BY ALL)
SELECT model_name, weighted, cutoff,
       round_even(coalesce(wins / nullif((tp + fn) * (tn + fp), 0), 0), 5) AS auc,
       round_even(coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0), 5) AS f1_score,
       round_even(coalesce(tp / nullif(tp + fp, 0), 0), 5) AS precision_score,
       round_even(coalesce(tp / nullif(tp + fn, 0), 0), 5) AS recall_score,
       round_even(coalesce((tp + tn) / nullif(tp + tn + fp + fn, 0), 0), 5) AS accuracy,
       round_even(coalesce((tp * tn - fp * fn)
                           / nullif(sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0), 5) AS mcc,
       tn, fp, fn, tp
FROM cells
