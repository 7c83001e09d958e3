SELECT match_id, innings, over_in_innings, delivery_in_over, delivery_key FROM {hashed_deliveries}
