-- The digital features of all months.
WITH part AS (
    SELECT customer_id, date_of_data, '#' || segment AS suffix, count(*) AS n,
           sum(amount)::DOUBLE AS total, max(amount)::DOUBLE AS top, min(amount)::DOUBLE AS low,
           avg(amount) AS mean, max(sales_date) AS last_day
    FROM ${online_purchases},
         unnest(['', '_merchant_group_' || merchant_group,
                 CASE WHEN sub_prod_type IN ('JP', 'CD', 'CH') THEN '_sub_prod_type_' || lower(sub_prod_type) END
                ]) s(segment)
    GROUP BY ALL),
wide AS (
    PIVOT part
    ON suffix IN (
        '#', '#_merchant_group_restaurants', '#_merchant_group_transportation', '#_merchant_group_leisure',
        '#_merchant_group_wellness', '#_merchant_group_fashion', '#_merchant_group_airline',
        '#_sub_prod_type_jp', '#_sub_prod_type_cd', '#_sub_prod_type_ch')
    USING max(n) AS "#count_ol_spending", max(total) AS "#sum_ol_amt", max(top) AS "#max_ol_amt",
          max(low) AS "#min_ol_amt", max(mean) AS "#avg_ol_amt", max(last_day) AS "#last_date_ol"
    GROUP BY customer_id, date_of_data),
spend AS (SELECT customer_id, date_of_data, COLUMNS('#(.*)_#(.*)') AS '\2\1' FROM wide)
SELECT coalesce(s.customer_id, p.customer_id) AS customer_id,
       coalesce(s.date_of_data, p.date_of_data) AS date_of_data,
       s.* EXCLUDE (customer_id, date_of_data, last_date_ol), p.* EXCLUDE (customer_id, date_of_data)
FROM spend s
FULL JOIN ${channel_counts} p
    ON s.customer_id IS NOT DISTINCT FROM p.customer_id AND s.date_of_data = p.date_of_data
