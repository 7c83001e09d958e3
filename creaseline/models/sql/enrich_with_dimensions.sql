SELECT match_id, player_id, player_name, team_name, match_date, venue_name, event_name, winner_team_name
FROM {player_match_performance}
