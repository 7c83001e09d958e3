SELECT match_id, match_date_key, bowling_team_id, bowler_id, dot_balls, fours_conceded, sixes_conceded
FROM {bowling_figures}
