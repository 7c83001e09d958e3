WITH tested(model, column_name, keys) AS (
    SELECT 'dim_dates', 'date_key', list(date_key::TEXT) FROM {dim_dates}
    UNION ALL SELECT 'dim_events', 'event_id', list(event_id) FROM {dim_events}
    UNION ALL SELECT 'dim_teams', 'team_id', list(team_id) FROM {dim_teams}
    UNION ALL SELECT 'dim_venues', 'venue_id', list(venue_id) FROM {dim_venues}
    UNION ALL SELECT 'dim_players', 'player_id', list(player_id) FROM {dim_players}
    UNION ALL SELECT 'dim_officials', 'official_id', list(official_id) FROM {dim_officials}
    UNION ALL SELECT 'dim_matches', 'match_id', list(match_id::TEXT) FROM {dim_matches}
    UNION ALL SELECT 'fct_deliveries', 'delivery_key', list(delivery_key) FROM {fct_deliveries}
),
entries AS (SELECT model, unnest(keys) AS entry FROM tested),
offences(model, test_name) AS (
    SELECT model, 'unique' FROM entries WHERE entry IS NOT NULL GROUP BY model, entry HAVING count() > 1
    UNION ALL
    SELECT model, 'not_null' FROM entries WHERE entry IS NULL
)
SELECT model, column_name, test_name, count(offences.model) AS failures, failures = 0 AS passed
FROM (SELECT model, column_name, unnest(['unique', 'not_null']) AS test_name FROM tested)
LEFT JOIN offences USING (model, test_name)
GROUP BY model, column_name, test_name
