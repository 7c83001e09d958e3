SELECT
    team, opponent,
    count() AS played,
    count() FILTER (winner = team) AS won,
    count() FILTER (winner = opponent) AS lost,
    played - won - lost AS undecided,
    max(if(winner = team, by_runs, NULL)) AS best_win_by_runs,
    max(if(winner = team, by_wickets, NULL)) AS best_win_by_wickets,
    max(match_date) AS last_played
FROM (SELECT *, unnest([team_1, team_2]) AS team, unnest([team_2, team_1]) AS opponent FROM {match_records})
WHERE team <> opponent
GROUP BY team, opponent
