WITH cell AS (SELECT * FROM ${input_values} WHERE is_eligible),
edge AS (
    SELECT feature, k, min(x) AS x
    FROM (SELECT feature, x, count(*) OVER (PARTITION BY feature ORDER BY x) AS up_to,
                 count(*) OVER (PARTITION BY feature) AS n
          FROM cell WHERE in_cohort AND x IS NOT NULL), generate_series(1, 9) steps(k)
    WHERE up_to * 10 >= n * k
    GROUP BY ALL),
binned AS (
    SELECT *, CASE WHEN x IS NULL THEN 10
                   ELSE (SELECT count(*) FROM edge e WHERE e.feature = c.feature AND e.x < c.x) END AS bin
    FROM cell c),
actual AS (
    SELECT feature, date_of_data, k, count(*) AS n, avg((bin = k)::INT) AS a
    FROM binned, generate_series(0, 10) bins(k) GROUP BY ALL),
base AS (
    SELECT feature, k, greatest(avg((bin = k)::INT), 0.0001) AS b
    FROM binned, generate_series(0, 10) bins(k) WHERE in_cohort GROUP BY feature, k)
SELECT feature, date_of_data, max(n) AS n_rows, max(a) FILTER (k = 10) AS missing_share,
       sum((greatest(a, 0.0001) - b) * ln(greatest(a, 0.0001) / b)) AS psi
FROM actual LEFT JOIN base USING (feature, k)
GROUP BY ALL
