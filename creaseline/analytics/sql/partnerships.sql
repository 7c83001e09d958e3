WITH balls AS (
    SELECT *, 1 + (count(wicket_kind) OVER earlier)::INT AS stand_number
    FROM {ball_records}
    WINDOW earlier AS (
        PARTITION BY match_id, innings ORDER BY over_number, delivery_number
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    match_id, innings, stand_number,
    list_min(first([batter, non_striker] ORDER BY over_number, delivery_number)) AS batter_a,
    list_max(first([batter, non_striker] ORDER BY over_number, delivery_number)) AS batter_b,
    count() AS balls,
    sum(ifnull(runs_total, 0))::BIGINT AS runs,
    (sum(runs) OVER (PARTITION BY match_id, innings ORDER BY stand_number))::BIGINT AS score_at_end,
    last(wicket_kind ORDER BY over_number, delivery_number) IS NULL AS is_unbroken,
    if(is_unbroken, NULL, last(wicket_player_out ORDER BY over_number, delivery_number)) AS player_out
FROM balls
GROUP BY match_id, innings, stand_number
