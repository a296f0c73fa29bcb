WITH cells AS (
    SELECT model_name, pct::INT AS cutoff_pct,
           count(*) FILTER (is_increase = 0 AND score < pct / 100) AS tn,
           count(*) FILTER (is_increase = 0 AND score >= pct / 100) AS fp,
           count(*) FILTER (is_increase = 1 AND score < pct / 100) AS fn,
           count(*) FILTER (is_increase = 1 AND score >= pct / 100) AS tp
    FROM ${labelled_scores}, generate_series(5, 95, 5) cutoffs(pct)
    GROUP BY model_name, pct)
SELECT *,
       round_even(coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0), 5) AS f1_score,
       round_even(coalesce(tp / nullif(tp + fp, 0), 0), 5) AS precision_score,
       round_even(coalesce(tp / nullif(tp + fn, 0), 0), 5) AS recall_score,
       round_even((tp + tn) / (tp + tn + fp + fn), 5) AS accuracy,
       round_even(coalesce((tp * tn - fp * fn)
                           / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0), 5) AS mcc
FROM cells
