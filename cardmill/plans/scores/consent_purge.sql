WITH latest AS (
    SELECT * FROM ${dated_attributes}
    QUALIFY date_of_data = max(date_of_data) OVER (PARTITION BY customer_id))
SELECT model_name, date_of_data, count(*) FILTER (NOT stays) AS rows_removed,
       count(DISTINCT customer_id) FILTER (NOT stays) AS customers_removed, count(*) FILTER (stays) AS rows_kept
FROM (SELECT *, customer_id IN (SELECT customer_id FROM latest WHERE consent_a = 1 AND consent_b = 1) AS stays
      FROM score_history)
GROUP BY ALL
