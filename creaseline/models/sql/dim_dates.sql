SELECT
    strftime(full_date, '%Y%m%d')::INT AS date_key,
    full_date,
    strftime(full_date, '%Y')::INT AS year,
    strftime(full_date, '%m')::INT AS month_number,
    strftime(full_date, '%d')::INT AS day_of_month,
    strftime(full_date, '%w')::INT AS day_of_week_number,
    strftime(full_date, '%j')::INT AS day_of_year,
    strftime(full_date, '%V')::INT AS week_of_year,
    quarter(full_date)::INT AS quarter_of_year,
    dayname(full_date) AS day_name,
    monthname(full_date) AS month_name
FROM {date_spine}
