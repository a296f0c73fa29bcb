WITH deciles AS (
    SELECT model_name, decile, count(*) AS n_rows, sum(is_increase)::BIGINT AS n_positive,
           min(score) AS min_score, avg(score) AS mean_score, avg(is_increase) AS positive_rate
    FROM (SELECT *, (1 + 10 * (rank() OVER (whole ORDER BY score DESC) - 1) // count(*) OVER whole)::INT AS decile
          FROM ${labelled_scores}
          WINDOW whole AS (PARTITION BY model_name))
    GROUP BY ALL)
SELECT *, positive_rate * sum(n_rows) OVER whole / nullif(sum(n_positive) OVER whole, 0) AS lift,
       sum(n_positive) OVER (whole ORDER BY decile) / nullif(sum(n_positive) OVER whole, 0) AS captured_share
FROM deciles
WINDOW whole AS (PARTITION BY model_name)
