WITH credits AS (
    SELECT
        event_name, season, wicket_kind,
        unnest(list_distinct(CASE
            WHEN wicket_kind IN ('caught', 'stumped') THEN [wicket_fielder_1]
            WHEN wicket_kind = 'caught and bowled' THEN [bowler]
            WHEN wicket_kind = 'run out' THEN [wicket_fielder_1, wicket_fielder_2]
        END)) AS fielder
    FROM {ball_records}
)
SELECT
    fielder, event_name, season,
    count() FILTER (wicket_kind LIKE 'caught%') AS catches,
    count() FILTER (wicket_kind = 'stumped') AS stumpings,
    count() FILTER (wicket_kind = 'run out') AS run_outs,
    count() AS dismissals
FROM credits
GROUP BY ALL
