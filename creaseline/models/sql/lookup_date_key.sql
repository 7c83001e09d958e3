SELECT match_id, innings, over_in_innings, delivery_in_over, date_key AS match_date_key
FROM {stage_deliveries}
LEFT JOIN {dim_dates} ON full_date = match_date
