WITH shared_fact AS MATERIALIZED {fct_deliveries},
batted AS (SELECT * RENAME (batter_id AS player_id) FROM {batting_scorecard: fct_deliveries=shared_fact}),
bowled AS (SELECT * RENAME (bowler_id AS player_id) FROM {bowling_scorecard: fct_deliveries=shared_fact})
SELECT
    match_id,
    player_id,
    ifnull(batting_team_id, bowling_team_id) AS team_id,
    ifnull(batted.match_date_key, bowled.match_date_key) AS date_key,
    batted.* EXCLUDE (match_id, match_date_key, batting_team_id, player_id, batter_name)
        RENAME (fours AS batting_fours, sixes AS batting_sixes, strike_rate AS batting_strike_rate),
    bowled.* EXCLUDE (match_id, match_date_key, bowling_team_id, player_id, bowler_name)
        RENAME (fours_conceded AS bowling_fours_conceded, sixes_conceded AS bowling_sixes_conceded)
FROM batted FULL JOIN bowled USING (match_id, player_id)
