SELECT * EXCLUDE (is_null) FROM (
    SELECT
        unnest(['match_id', 'innings', 'over_number', 'delivery_number', 'city', 'dates_1', 'event_name',
            'batter', 'bowler']) AS column_name,
        unnest([match_id::TEXT, innings::TEXT, over_number::TEXT, delivery_number::TEXT, city, dates_1, event_name,
            batter, bowler]) IS NULL AS is_null,
        match_id, innings, over_number, delivery_number
    FROM raw_deliveries
)
WHERE is_null
