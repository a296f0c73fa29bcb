WITH cell AS (
    SELECT 'spending' AS feature_table, *
    FROM (SELECT date_of_data, COLUMNS('^(count|sum|max|min|avg)_')::DOUBLE FROM ${spending_monthly})
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (date_of_data))))
    UNION ALL
    SELECT 'payment', *
    FROM (SELECT date_of_data, COLUMNS('^(is|count|sum|max|min|avg|md|no)_')::DOUBLE FROM ${payment_monthly})
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (date_of_data))))
    UNION ALL
    SELECT 'account', *
    FROM (SELECT date_of_data, COLUMNS('^(limit|available|pct|count|max)_|_to$')::DOUBLE
          FROM ${account_monthly})
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (date_of_data))))
    UNION ALL
    SELECT 'digital', *
    FROM (SELECT date_of_data, COLUMNS('^(count|sum|max|min|avg|pct)_')::DOUBLE FROM ${digital_monthly})
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (date_of_data)))))
SELECT feature_table, date_of_data, column_name, count(x) AS n_values, avg(x) AS mean_value,
       stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM cell
GROUP BY ALL
