SELECT
    match_date_key,
    count() AS deliveries,
    count(DISTINCT match_id) AS matches,
    count(DISTINCT batting_team_id) AS batting_teams,
    sum(ifnull(runs_total, 0))::BIGINT AS runs,
    count() FILTER (is_wicket) AS wickets
FROM {fct_deliveries}
GROUP BY ALL
