WITH RECURSIVE standing AS (SELECT * FROM ${monthly_states} WHERE date_of_data <= '202412'),
known AS (SELECT unnest(string_split('A M B X 1 2 3 4 5 6 7 8 9 other', ' ')) AS state),
observed AS (
    SELECT a.state, b.state AS next_state, count(*) / sum(count(*)) OVER (PARTITION BY a.state) AS rate
    FROM standing a
    JOIN standing b ON b.customer_id = a.customer_id AND b.month_start = a.month_start + INTERVAL 1 MONTH
    GROUP BY a.state, b.state),
rates AS (
    SELECT * FROM observed
    UNION ALL SELECT state, state, (state NOT IN (SELECT state FROM observed))::INT FROM known),
forecast(months_ahead, state, expected_customers) AS (
    SELECT 0, state, (count(*) FILTER (date_of_data = '202412'))::DOUBLE
    FROM known LEFT JOIN standing USING (state) GROUP BY state
    UNION ALL
    SELECT months_ahead + 1, next_state, sum(expected_customers * rate)
    FROM forecast JOIN rates USING (state) WHERE months_ahead < 12 GROUP BY months_ahead, next_state)
SELECT * FROM forecast
