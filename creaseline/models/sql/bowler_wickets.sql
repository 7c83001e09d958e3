SELECT match_id, match_date_key, bowling_team_id, bowler_id, wickets_taken
FROM {bowling_figures}
