WITH balls AS MATERIALIZED (SELECT *, [innings, over_number, delivery_number] AS place FROM {ball_records})
SELECT
    change.match_id, change.innings, change.over_number, change.delivery_number,
    change.replacement_in, change.replacement_out, change.replacement_team,
    count() FILTER (ball.batter = change.replacement_in) AS balls_faced,
    ifnull(sum(ball.runs_batter) FILTER (ball.batter = change.replacement_in), 0)::BIGINT AS runs,
    count() FILTER (ball.bowler = change.replacement_in) AS balls_bowled,
    count() FILTER (ball.bowler = change.replacement_in AND ball.is_strike) AS wickets,
    change.winner = change.replacement_team AS team_won
FROM balls AS change
JOIN balls AS ball ON ball.match_id = change.match_id AND ball.place >= change.place
WHERE change.replacement_in IS NOT NULL
GROUP BY ALL
