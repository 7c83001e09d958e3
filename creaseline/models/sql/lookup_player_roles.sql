-- With each other id listed once, nothing repeats a row.
WITH events AS (SELECT DISTINCT event_id FROM {dim_events}),
venues AS (SELECT DISTINCT venue_id FROM {dim_venues}),
sides AS (SELECT DISTINCT team_id FROM {dim_teams})
SELECT
    match_id, innings, over_in_innings, delivery_in_over,
    batter_id, bowler_id, non_striker_id, wicket_player_out_id, wicket_fielder1_id, wicket_fielder2_id
FROM {fct_deliveries: dim_events=events dim_venues=venues dim_teams=sides}
