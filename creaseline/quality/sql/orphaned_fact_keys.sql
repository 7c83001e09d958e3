WITH later AS MATERIALIZED {later_source},
used AS (
    UNPIVOT (SELECT COLUMNS(lambda name: suffix(name, '_id') AND name <> 'event_id')::TEXT FROM {fct_deliveries})
    ON COLUMNS(*) INTO NAME column_name VALUE missing_key
),
members(dimension, member) AS (
    SELECT 'dim_matches', match_id::TEXT FROM later
    UNION SELECT 'dim_venues', venue_id FROM {dim_venues: raw_deliveries=later}
    UNION SELECT 'dim_teams', team_id FROM {dim_teams: raw_deliveries=later}
    UNION SELECT 'dim_players', player_id FROM {dim_players: raw_deliveries=later}
)
SELECT
    CASE
        WHEN column_name = 'match_id' THEN 'dim_matches'
        WHEN column_name = 'venue_id' THEN 'dim_venues'
        WHEN column_name LIKE '%team_id' THEN 'dim_teams'
        ELSE 'dim_players'
    END AS target,
    column_name,
    missing_key,
    count() AS n_records
FROM used
WHERE NOT EXISTS (FROM members WHERE dimension = target AND member = missing_key)
GROUP BY ALL
