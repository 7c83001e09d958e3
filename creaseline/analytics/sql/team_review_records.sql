SELECT
    event_name,
    season,
    review_by AS team,
    count() AS reviews,
    count() FILTER (review_decision = 'upheld') AS upheld,
    count() FILTER (review_umpires_call AND review_decision IS DISTINCT FROM 'upheld') AS umpires_calls,
    reviews - upheld - umpires_calls AS wasted,
    upheld / reviews AS success_rate
FROM {ball_records}
WHERE review_by IS NOT NULL
GROUP BY event_name, season, review_by
