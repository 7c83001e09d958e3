SELECT match_id, match_date_key, bowling_team_id, bowler_id, balls_bowled, overs_bowled_decimal
FROM {bowling_figures}
