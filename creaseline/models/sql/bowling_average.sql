SELECT match_id, match_date_key, bowling_team_id, bowler_id, runs_conceded, wickets_taken, bowling_average
FROM {bowling_figures}
