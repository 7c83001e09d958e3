WITH RECURSIVE players AS MATERIALIZED {dim_players},
reached(player_id, origin) AS (
    SELECT player_id, player_id FROM players
    UNION
    SELECT namesake.player_id, origin
    FROM reached JOIN players USING (player_id) JOIN players AS namesake USING (player_name)
),
clusters AS (SELECT player_id, min(origin) AS cluster_id FROM reached GROUP BY ALL)
SELECT DISTINCT
    player_id,
    cluster_id,
    count(DISTINCT player_id) OVER (PARTITION BY cluster_id) AS cluster_ids,
    count(DISTINCT player_name) OVER (PARTITION BY cluster_id) AS cluster_names
FROM clusters JOIN players USING (player_id)
