SELECT match_id, player_id, team_id, opponent_team_id FROM {player_match_performance}
