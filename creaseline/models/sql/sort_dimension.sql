WITH members(dimension, member_id, member_name, city) AS (
    SELECT 'dim_dates', date_key::TEXT, strftime(full_date, '%Y-%m-%d'), NULL FROM {dim_dates}
    UNION ALL SELECT 'dim_teams', team_id, team_name, NULL FROM {dim_teams}
    UNION ALL SELECT 'dim_venues', venue_id, venue_name, city FROM {dim_venues}
    UNION ALL SELECT 'dim_players', player_id, player_name, NULL FROM {dim_players}
    UNION ALL SELECT 'dim_officials', official_id, official_name, NULL FROM {dim_officials}
)
SELECT
    dimension,
    row_number() OVER (PARTITION BY dimension ORDER BY city, member_name NULLS LAST, member_id) AS position,
    member_id,
    member_name
FROM members
