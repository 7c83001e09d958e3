SELECT match_id, match_date_key, batting_team_id, batter_id, is_out
FROM {batting_figures}
