SELECT * EXCLUDE (date_of_data, month_start) FROM ${purchases}
