SELECT match_id, match_date_key, bowling_team_id, bowler_id, runs_conceded, balls_bowled, economy_rate
FROM {bowling_figures}
