SELECT
    match_id, match_date_key, bowling_team_id, bowler_id,
    count() AS balls_bowled,
    concat(balls_bowled // 6, '.', balls_bowled % 6)::DOUBLE AS overs_bowled_decimal,
    sum(runs_total)::BIGINT AS runs_conceded,
    count() FILTER (is_strike) AS wickets_taken,
    count() FILTER (runs_total = 0) AS dot_balls,
    count() FILTER (runs_total = 4) AS fours_conceded,
    count() FILTER (runs_total = 6) AS sixes_conceded,
    sum(extras_wides)::BIGINT AS wides,
    sum(extras_noballs)::BIGINT AS noballs,
    round(6 * runs_conceded / balls_bowled * (1 + 1e-14), 2) AS economy_rate,
    round(runs_conceded / nullif(wickets_taken, 0) * (1 + 1e-14), 2) AS bowling_average,
    round(balls_bowled / nullif(wickets_taken, 0) * (1 + 1e-14), 2) AS bowling_strike_rate
FROM {counted_deliveries}
GROUP BY match_id, match_date_key, bowling_team_id, bowler_id
HAVING bowler_id IS NOT NULL
