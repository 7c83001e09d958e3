SELECT player_id, player_name FROM {player_mentions} GROUP BY ALL
