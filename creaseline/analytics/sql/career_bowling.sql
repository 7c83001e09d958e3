WITH outings AS (
    SELECT * EXCLUDE (bowler_name), ifnull(runs_conceded, 0) AS cost, min(bowler_name) AS name
    FROM {bowling_scorecard} WHERE bowling_team_id IS NOT NULL GROUP BY ALL
)
SELECT
    bowler_id,
    min(name) AS bowler_name,
    count() AS innings,
    sum(balls_bowled)::BIGINT AS balls,
    sum(cost)::BIGINT AS runs,
    sum(wickets_taken)::BIGINT AS wickets,
    count() FILTER (wickets_taken >= 5) AS five_wicket_hauls,
    max(wickets_taken) AS best_wickets,
    first(cost ORDER BY wickets_taken DESC, cost) AS best_runs,
    first(match_id ORDER BY wickets_taken DESC, cost, match_id) AS best_match_id,
    concat(balls // 6, '.', balls % 6)::DOUBLE AS overs,
    round(6 * runs / balls * (1 + 1e-14), 2) AS economy_rate,
    round(runs / nullif(wickets, 0) * (1 + 1e-14), 2) AS bowling_average,
    round(balls / nullif(wickets, 0) * (1 + 1e-14), 2) AS strike_rate
FROM outings
GROUP BY bowler_id
