SELECT match_id, match_date_key, bowling_team_id, bowler_id, wides, noballs
FROM {bowling_figures}
