SELECT full_date, date_key FROM {dim_dates}
