SELECT match_id, match_date_key, batting_team_id, batter_id, total_runs, balls_faced, strike_rate
FROM {batting_figures}
