WITH present AS (SELECT * FROM {ball_records} WHERE over_number >= 0 AND delivery_number >= 1),
numbers(match_id, innings, gap_kind, over_number, number, lowest) AS (
    SELECT match_id, innings, 'over', NULL, over_number, 0 FROM present
    UNION
    SELECT match_id, innings, 'delivery', over_number, delivery_number, 1 FROM present
)
SELECT
    match_id, innings, gap_kind, over_number,
    ifnull(lag(number) OVER (PARTITION BY match_id, innings, gap_kind, over_number ORDER BY number) + 1, lowest)
        AS first_missing,
    number - 1 AS last_missing
FROM numbers
QUALIFY first_missing < number
