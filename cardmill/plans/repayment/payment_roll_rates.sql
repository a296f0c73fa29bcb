WITH standing AS ${monthly_states}
SELECT *, n_customers / sum(n_customers) OVER (PARTITION BY date_of_data, from_state) AS share
FROM (SELECT a.date_of_data, a.state AS from_state, coalesce(b.state, 'absent') AS to_state,
             count(*) AS n_customers
      FROM standing a
      LEFT JOIN standing b
          ON b.customer_id = a.customer_id AND b.month_start = a.month_start + INTERVAL 1 MONTH
      GROUP BY ALL)
