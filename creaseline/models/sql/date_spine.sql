SELECT first_date + unnest(range(last_date - first_date + 1))::INT AS full_date FROM {date_bounds}
