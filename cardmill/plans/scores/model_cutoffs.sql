-- The KS cutoff of each model that has both classes.
SELECT model_name, last(threshold ORDER BY gap, threshold) FILTER (gap > 0) AS cutoff
FROM (SELECT *, tp::HUGEINT * max(fp) OVER whole - fp::HUGEINT * max(tp) OVER whole AS gap
      FROM ${roc_curve}
      WHERE tpr IS NOT NULL AND fpr IS NOT NULL
      WINDOW whole AS (PARTITION BY model_name))
GROUP BY model_name
