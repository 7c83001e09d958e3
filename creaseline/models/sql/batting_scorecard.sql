SELECT
    match_id, match_date_key, batting_team_id, batter_id, player_name AS batter_name,
    figures.* EXCLUDE (match_id, match_date_key, batting_team_id, batter_id)
FROM {batting_figures} AS figures
LEFT JOIN {dim_players} ON player_id = batter_id
