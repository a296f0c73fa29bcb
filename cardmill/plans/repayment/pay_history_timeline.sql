WITH claim AS (
    SELECT customer_id, date_of_data AS period, substr(pay_history_all, k + 1, 1) AS letter,
           strftime(month_start - to_months(k::INT), '%Y%m') AS about
    FROM (SELECT *, unnest(range(length(pay_history_all))) AS k FROM ${dated_status})
    WHERE customer_id IS NOT NULL)
SELECT customer_id, about AS date_of_data, right(max(period || letter), 1) AS status, max(period) AS stated_in,
       count(DISTINCT period) AS n_statements, count(DISTINCT letter) > 1 AS revised
FROM claim
WHERE regexp_full_match(letter, '[AMBX0-9]')
GROUP BY ALL
