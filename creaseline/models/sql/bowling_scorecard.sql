SELECT
    match_id, match_date_key, bowling_team_id, bowler_id, player_name AS bowler_name,
    figures.* EXCLUDE (match_id, match_date_key, bowling_team_id, bowler_id)
FROM {bowling_figures} AS figures
LEFT JOIN {dim_players} ON player_id = bowler_id
