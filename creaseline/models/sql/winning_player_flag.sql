SELECT match_id, player_id, team_id, winner_team_id, is_winning_team_player FROM {player_match_performance}
