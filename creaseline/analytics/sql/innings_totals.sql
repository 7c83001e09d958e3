SELECT
    match_id,
    innings,
    CASE innings WHEN 1 THEN max(team_1) WHEN 2 THEN max(team_2) END AS batting_team,
    sum(ifnull(runs_total, 0))::BIGINT AS runs,
    count(wicket_kind) AS wickets,
    count() FILTER (is_legal) AS legal_balls,
    sum(coalesce(COLUMNS('^extras_(.*)'), 0))::BIGINT AS "\1",
    round(6 * runs / nullif(legal_balls, 0) * (1 + 1e-14), 2) AS run_rate
FROM {ball_records}
GROUP BY match_id, innings
