SELECT
    to_timestamp(3600 * floor(epoch_us(received_at) / 3600e6)) AS hour_start,
    count(DISTINCT message_id) AS messages,
    count() - count(DISTINCT message_id) AS redeliveries,
    count(DISTINCT message_id) FILTER (delay IS NULL) AS untimed,
    count(DISTINCT message_id) FILTER (delay > 60) AS late,
    max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(bowled_at)) / 1e6 AS delay FROM ball_feed)
GROUP BY ALL
