SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY date_of_data) AS share
FROM (SELECT period AS date_of_data, is_increase, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers
      FROM ${training_cohort}, unnest([date_of_data, 'all']) periods(period)
      GROUP BY period, is_increase)
