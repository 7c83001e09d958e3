SELECT match_id, innings, over_in_innings, delivery_in_over, event_id, venue_id
FROM {hashed_deliveries}
LEFT JOIN {dim_events} ON event_id = event_hash
LEFT JOIN {dim_venues} ON venue_id = venue_hash
