WITH names AS (
    SELECT player_name, list(player_id ORDER BY player_id) FILTER (player_id <> player_name) AS ids
    FROM {dim_players}
    WHERE player_name IS NOT NULL
    GROUP BY ALL
)
SELECT
    player_name,
    ifnull(ids[1], player_name) AS player_id,
    ifnull(len(ids), 0) AS registered_ids,
    registered_ids > 1 AS is_ambiguous
FROM names
