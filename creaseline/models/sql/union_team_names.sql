SELECT team_name, team_type FROM {dim_teams}
