SELECT DISTINCT source, player_id, player_name FROM {player_mentions}
