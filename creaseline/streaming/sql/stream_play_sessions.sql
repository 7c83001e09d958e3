WITH usable AS (
    SELECT DISTINCT message_id, match_id, innings, bowled_at, epoch_us(bowled_at) AS instant
    FROM ball_feed
    WHERE match_id IS NOT NULL AND epoch_us(received_at) - epoch_us(bowled_at) <= 3600e6
),
flagged AS (
    SELECT *, instant - lag(instant) OVER (PARTITION BY match_id ORDER BY instant) > 600e6 AS follows_pause FROM usable
)
SELECT
    match_id,
    min(bowled_at) AS session_start,
    max(bowled_at) AS session_end,
    count() AS messages,
    min(innings) AS first_innings,
    max(innings) AS last_innings
FROM (SELECT *, count() FILTER (follows_pause) OVER (PARTITION BY match_id ORDER BY instant) AS pauses FROM flagged)
GROUP BY match_id, pauses
