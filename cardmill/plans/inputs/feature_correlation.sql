WITH cell AS (SELECT * FROM ${input_values} WHERE in_cohort AND x IS NOT NULL),
listed AS ${input_names},
measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
           CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
    FROM cell a JOIN cell b USING (customer_id, date_of_data)
    GROUP BY ALL)
SELECT a.feature AS feature_a, b.feature AS feature_b, coalesce(n, 0) AS n_rows, correlation
FROM listed a
JOIN listed b ON a.feature < b.feature
LEFT JOIN measured m ON m.feature_a = a.feature AND m.feature_b = b.feature
