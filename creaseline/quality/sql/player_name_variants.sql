WITH names AS (
    SELECT
        player_name AS name,
        regexp_replace(lower(strip_accents(player_name)), '[^a-z]', '', 'g') AS plain,
        list(player_id) AS ids
    FROM {dim_players}
    WHERE plain <> ''
    GROUP BY ALL
)
SELECT
    a.name AS name_a,
    b.name AS name_b,
    levenshtein(a.plain, b.plain)::INT AS distance,
    list_has_any(a.ids, b.ids) AS share_id
FROM names AS a JOIN names AS b ON a.name < b.name
WHERE distance <= 1
