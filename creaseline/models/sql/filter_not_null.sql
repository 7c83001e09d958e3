SELECT match_id, innings, over_in_innings, delivery_in_over, venue, city
FROM {stage_deliveries}
WHERE venue || city IS NOT NULL
