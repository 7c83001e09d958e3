SELECT player_id, player_name, min(day) AS first_seen, max(day) AS last_seen
FROM (
    SELECT *, if(dates_1 SIMILAR TO '\d{4}-\d\d-\d\d' AND dates_1 >= '0001', try_cast(dates_1 AS DATE), NULL) AS day
    FROM {player_mentions}
)
GROUP BY ALL
