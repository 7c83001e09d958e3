WITH missed(lookup, source_value, match_id) AS (
    SELECT 'date', dates_1, match_id FROM raw_deliveries
    WHERE (dates_1 SIMILAR TO '\d{4}-\d\d-\d\d' AND try_cast(dates_1 AS DATE) >= '0001-01-01') IS NOT TRUE
    UNION ALL
    SELECT 'venue', venue, match_id FROM raw_deliveries WHERE city IS NULL
    UNION ALL
    SELECT 'fielder', fielder, match_id
    FROM (SELECT match_id, unnest([wicket_fielder_1, wicket_fielder_2]) AS fielder FROM raw_deliveries)
    ANTI JOIN {dim_players} ON player_name = fielder
)
SELECT lookup, source_value, count() AS misses, count(DISTINCT match_id) AS matches
FROM missed
WHERE source_value IS NOT NULL
GROUP BY ALL
