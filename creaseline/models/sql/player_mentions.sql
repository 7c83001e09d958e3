-- Every mention of a player that has an id, with where and when it occurs.
SELECT * FROM (
    SELECT 'team_' || side AS source, player_id, player_name, dates_1 FROM {roster_slots}
    UNION
    SELECT 'award', player_of_match_id, player_of_match, dates_1 FROM {raw_deliveries}
    UNION
    SELECT 'field', name, name, dates_1
    FROM (SELECT dates_1, unnest([batter, bowler, non_striker, wicket_player_out]) AS name FROM {raw_deliveries})
)
WHERE player_id IS NOT NULL
