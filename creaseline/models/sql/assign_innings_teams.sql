-- With each event and venue id listed once, only teams can repeat a row.
WITH events AS (SELECT DISTINCT event_id FROM {dim_events}), venues AS (SELECT DISTINCT venue_id FROM {dim_venues})
SELECT match_id, innings, over_in_innings, delivery_in_over, batting_team_id, bowling_team_id
FROM {fct_deliveries: dim_events=events dim_venues=venues}
