WITH teams AS (SELECT team_id FROM {dim_teams}),
ids AS (SELECT player_name, player_id FROM {player_name_resolution}),
balls AS (
    SELECT *, CASE innings WHEN 1 THEN [first_hash, second_hash] WHEN 2 THEN [second_hash, first_hash] END AS sides
    FROM {hashed_deliveries}
)
SELECT
    delivery_key, match_id, event_id, match_date_key, venue_id, batting_team_id, bowling_team_id,
    batter_id, bowler_id, non_striker_id, wicket_player_out_id, wicket_fielder1_id, wicket_fielder2_id,
    innings, over_in_innings, delivery_in_over, COLUMNS('^(runs|extras)_|_remaining$'),
    is_powerplay, wicket_kind IS NOT NULL AS is_wicket, is_super_over, is_review_umpires_call,
    wicket_kind, COLUMNS('^review_')
FROM balls
LEFT JOIN {dim_events} ON event_id = event_hash
LEFT JOIN {dim_venues} ON venue_id = venue_hash
LEFT JOIN teams AS batting(batting_team_id) ON batting_team_id = sides[1]
LEFT JOIN teams AS bowling(bowling_team_id) ON bowling_team_id = sides[2]
LEFT JOIN ids AS batters(batter, batter_id) USING (batter)
LEFT JOIN ids AS bowlers(bowler, bowler_id) USING (bowler)
LEFT JOIN ids AS partners(non_striker, non_striker_id) USING (non_striker)
LEFT JOIN ids AS dismissed(wicket_player_out, wicket_player_out_id) USING (wicket_player_out)
LEFT JOIN ids AS fielders(wicket_fielder_1, wicket_fielder1_id) USING (wicket_fielder_1)
LEFT JOIN ids AS helpers(wicket_fielder_2, wicket_fielder2_id) USING (wicket_fielder_2)
