SELECT DISTINCT review_id, message_id, review.match_id, review_by, review_decision, bowler, wicket_kind
FROM review_feed AS review
LEFT JOIN ball_feed AS ball
    ON ball.match_id = review.match_id AND ball.innings = review.innings
    AND ball.over_number = review.over_number AND ball.delivery_number = review.delivery_number
    AND epoch_us(decided_at) - epoch_us(bowled_at) BETWEEN 0 AND 300e6
