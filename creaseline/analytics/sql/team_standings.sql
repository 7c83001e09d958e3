WITH scoring AS (
    SELECT match_id, innings, sum(ifnull(runs_total, 0)) AS runs, count() FILTER (is_legal) AS balls
    FROM {ball_records} GROUP BY ALL
),
sides AS (
    SELECT *, unnest([1, 2]) AS side, unnest([team_1, team_2]) AS team, unnest([team_2, team_1]) AS opponent
    FROM {match_records} WHERE event_stage IS NULL AND team_1 <> team_2
)
SELECT
    event_name, season, team,
    count() AS played,
    count() FILTER (winner = team) AS won,
    count() FILTER (winner = opponent) AS lost,
    played - won - lost AS undecided,
    2 * won + undecided AS points,
    6 * sum(batting.runs) / nullif(sum(batting.balls), 0) - 6 * sum(bowling.runs) / nullif(sum(bowling.balls), 0)
        AS net_run_rate,
    (rank() OVER (PARTITION BY event_name, season ORDER BY points DESC, won DESC))::INT AS position
FROM sides
LEFT JOIN scoring AS batting ON batting.match_id = sides.match_id AND batting.innings = side
LEFT JOIN scoring AS bowling ON bowling.match_id = sides.match_id AND bowling.innings = 3 - side
GROUP BY event_name, season, team
