SELECT match_id, match_date_key, batting_team_id, batter_id, fours, sixes
FROM {batting_figures}
