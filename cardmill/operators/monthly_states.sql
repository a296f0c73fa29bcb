SELECT customer_id, date_of_data, month_start,
       CASE WHEN regexp_matches(history, '^[AMBX1-9]') THEN left(history, 1) ELSE 'other' END AS state
FROM (SELECT customer_id, date_of_data, month_start, max(pay_history_all) AS history
      FROM ${dated_status}
      WHERE customer_id IS NOT NULL
      GROUP BY ALL)
