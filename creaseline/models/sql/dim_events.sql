SELECT event_hash AS event_id, event_name, season, match_type, gender, overs_limit, team_type, balls_per_over
FROM {hashed_deliveries}
GROUP BY ALL
