WITH numbered AS (
    SELECT
        *,
        [innings, over_number, delivery_number] AS place,
        row_number() OVER (PARTITION BY match_id, bowler ORDER BY place)
            - row_number() OVER (PARTITION BY match_id, bowler, is_strike ORDER BY place) AS streak
    FROM {ball_records}
    WHERE bowler IS NOT NULL
)
SELECT
    match_id, min(place)[1] AS innings, min(place)[2] AS over_number, min(place)[3] AS delivery_number,
    bowler, count() AS wickets, wickets >= 3 AS is_hat_trick
FROM numbered
WHERE is_strike
GROUP BY match_id, bowler, streak
HAVING wickets >= 2
