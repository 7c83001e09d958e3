SELECT match_id, match_date_key, bowling_team_id, bowler_id, balls_bowled, runs_conceded
FROM {bowling_figures}
