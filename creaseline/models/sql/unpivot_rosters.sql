WITH on_field AS (
    SELECT DISTINCT match_id, unnest([batter, non_striker, bowler]) AS player_name, true AS seen FROM raw_deliveries
)
SELECT DISTINCT match_id, side, slot, team_name, player_id, player_name, seen IS TRUE AS batted_or_bowled
FROM {roster_slots}
LEFT JOIN on_field USING (match_id, player_name)
WHERE match_id IS NOT NULL AND player_id IS NOT NULL
