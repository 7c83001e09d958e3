SELECT full_date, day_name, month_name FROM {dim_dates}
