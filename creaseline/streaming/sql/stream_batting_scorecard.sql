SELECT
    match_id, innings, batter,
    sum(ifnull(runs_batter, 0))::BIGINT AS total_runs,
    count() AS balls_faced,
    count() FILTER (runs_batter = 4) AS fours,
    count() FILTER (runs_batter = 6) AS sixes,
    sign(count(wicket_kind) FILTER (wicket_player_out = batter))::INT AS is_out,
    round(100 * total_runs / balls_faced * (1 + 1e-14), 2) AS strike_rate,
    if(total_runs >= 100, 100, if(total_runs >= 50, 50, NULL)) AS milestone
FROM {latest_messages}
WHERE batter IS NOT NULL
GROUP BY match_id, innings, batter
