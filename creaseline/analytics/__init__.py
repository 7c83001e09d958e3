"""Statistics and reports for players, innings, teams, venues and competitions."""
