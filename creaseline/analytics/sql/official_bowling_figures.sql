WITH balls AS (
    SELECT
        *,
        ifnull(max(balls_per_over) FILTER (balls_per_over > 0) OVER own, 6) AS over_length,
        list(over_number::BIGINT) OVER own AS own_overs
    FROM {ball_records}
    WHERE bowler IS NOT NULL
    WINDOW own AS (PARTITION BY match_id, innings, bowler)
),
bowled AS (
    SELECT
        match_id, innings, bowler, over_length, over_number,
        NOT list_has_any(own_overs, [over_number::BIGINT - 1, over_number::BIGINT - 2]) AS opens_spell,
        count() FILTER (is_legal) AS legal,
        sum(list_sum([0, runs_batter, extras_wides, extras_noballs])) AS charged,
        count() FILTER (is_strike) AS taken
    FROM balls
    GROUP BY ALL
)
SELECT
    match_id, innings, bowler,
    sum(legal)::BIGINT AS legal_balls,
    concat(legal_balls // over_length, '.', legal_balls % over_length) AS overs,
    count() FILTER (legal >= over_length AND charged = 0) AS maidens,
    sum(charged)::BIGINT AS runs_conceded,
    sum(taken)::BIGINT AS wickets,
    count() FILTER (opens_spell) AS spells
FROM bowled
GROUP BY match_id, innings, bowler, over_length
