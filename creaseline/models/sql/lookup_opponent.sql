SELECT match_id, player_id, opponent_team_id, opponent_team_name FROM {player_match_performance}
