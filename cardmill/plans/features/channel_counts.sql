SELECT *, (count_promo_web + count_promo_mobile)
          / nullif(count_promo_web + count_promo_mobile + count_promo_call, 0) AS pct_ol_promo
FROM (SELECT customer_id, strftime(sent_on, '%Y%m') AS date_of_data,
             count(*) FILTER (upper(channel) = 'W') AS count_promo_web,
             count(*) FILTER (upper(channel) = 'M') AS count_promo_mobile,
             count(*) FILTER (upper(channel) = 'C') AS count_promo_call
      FROM (SELECT DISTINCT * FROM ${dated_responses})
      GROUP BY ALL)
