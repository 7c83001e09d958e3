SELECT min(match_date) AS first_date, max(match_date) AS last_date FROM {stage_deliveries}
