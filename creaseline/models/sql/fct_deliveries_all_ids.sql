WITH candidates AS {dim_players}
SELECT * FROM {fct_deliveries: player_name_resolution=candidates}
