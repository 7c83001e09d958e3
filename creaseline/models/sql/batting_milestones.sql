SELECT match_id, match_date_key, batting_team_id, batter_id, total_runs, scored_hundred, scored_fifty
FROM {batting_figures}
