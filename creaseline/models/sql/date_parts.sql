SELECT * EXCLUDE (date_key, day_name, month_name) FROM {dim_dates}
