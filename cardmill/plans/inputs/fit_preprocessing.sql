WITH cell AS ${filled_training_values},
bounds AS (
    SELECT feature, count(*) FILTER (is_missing) AS n_missing,
           CASE WHEN contains(feature, 'days_from') THEN max(filled) ELSE 0 END AS fill_value,
           quantile_cont(filled, 0.25) AS q1, quantile_cont(filled, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM ${input_names} LEFT JOIN cell USING (feature) GROUP BY feature),
scaling AS (
    SELECT feature, avg(capped) AS center,
           CASE WHEN count(DISTINCT capped) = 1 THEN 1 ELSE stddev_pop(capped) END AS scale
    FROM (SELECT feature, least(greatest(filled, lower_bound), upper_bound) AS capped
          FROM cell JOIN bounds USING (feature))
    GROUP BY feature)
SELECT * FROM bounds LEFT JOIN scaling USING (feature)
