-- The spending features of all months: one aggregate per part, turned into columns.
WITH part AS (
    SELECT customer_id, date_of_data, '#' || segment || scope AS suffix, count(*) AS n,
           sum(amount)::DOUBLE AS total, max(amount)::DOUBLE AS top, min(amount)::DOUBLE AS low,
           avg(amount) AS mean, max(sales_date) AS last_day
    FROM ${typed_purchases},
         unnest(['', '_merchant_group_' || merchant_group,
                 CASE WHEN sub_prod_type IN ('JP', 'CD', 'CH') THEN '_sub_prod_type_' || lower(sub_prod_type) END
                ]) s(segment),
         unnest(['', '_' || lower(card_type)]) c(scope)
    GROUP BY ALL),
wide AS (
    PIVOT part
    ON suffix IN (
        '#', '#_merchant_group_restaurants', '#_merchant_group_transportation', '#_merchant_group_leisure',
        '#_merchant_group_wellness', '#_merchant_group_fashion', '#_merchant_group_airline',
        '#_sub_prod_type_jp', '#_sub_prod_type_cd', '#_sub_prod_type_ch', '#_cr',
        '#_merchant_group_restaurants_cr', '#_merchant_group_transportation_cr',
        '#_merchant_group_leisure_cr', '#_merchant_group_wellness_cr', '#_merchant_group_fashion_cr',
        '#_merchant_group_airline_cr', '#_sub_prod_type_jp_cr', '#_sub_prod_type_cd_cr',
        '#_sub_prod_type_ch_cr', '#_yc', '#_merchant_group_restaurants_yc',
        '#_merchant_group_transportation_yc', '#_merchant_group_leisure_yc', '#_merchant_group_wellness_yc',
        '#_merchant_group_fashion_yc', '#_merchant_group_airline_yc', '#_sub_prod_type_jp_yc',
        '#_sub_prod_type_cd_yc', '#_sub_prod_type_ch_yc')
    USING max(n) AS "#count_spending", max(total) AS "#sum_amt", max(top) AS "#max_amt",
          max(low) AS "#min_amt", max(mean) AS "#avg_amt", max(last_day) AS "#last_date"
    GROUP BY customer_id, date_of_data)
SELECT * EXCLUDE (last_date, last_date_cr, last_date_yc)
FROM (SELECT customer_id, date_of_data, COLUMNS('#(.*)_#(.*)') AS '\2\1' FROM wide)
