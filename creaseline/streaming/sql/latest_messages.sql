-- The message that stands for each ball.
SELECT DISTINCT ON (match_id, innings, over_number, delivery_number) *
FROM ball_feed
WHERE COLUMNS(['match_id', 'innings', 'over_number', 'delivery_number']) IS NOT NULL
ORDER BY received_at DESC, message_id DESC
