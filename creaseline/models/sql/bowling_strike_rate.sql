SELECT match_id, match_date_key, bowling_team_id, bowler_id, balls_bowled, wickets_taken, bowling_strike_rate
FROM {bowling_figures}
