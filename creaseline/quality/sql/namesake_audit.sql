WITH on_field AS (
    SELECT DISTINCT match_id,
        unnest([batter, bowler, non_striker, wicket_player_out, wicket_fielder_1, wicket_fielder_2]) AS player_name
    FROM raw_deliveries
),
listed AS (
    SELECT match_id, player_name, count(DISTINCT player_id) AS candidates,
        if(count(DISTINCT player_id) = 1, max(player_id), NULL) AS roster_id
    FROM on_field LEFT JOIN {roster_slots} USING (match_id, player_name)
    WHERE match_id IS NOT NULL AND player_name IS NOT NULL
    GROUP BY match_id, player_name
)
SELECT listed.*, player_id AS fact_id,
    CASE WHEN candidates = 0 THEN 'unlisted' WHEN candidates > 1 THEN 'ambiguous'
         WHEN roster_id = player_id THEN 'confirmed' ELSE 'misattributed' END AS status
FROM listed LEFT JOIN {player_name_resolution} USING (player_name)
