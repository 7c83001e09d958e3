WITH progress AS (
    SELECT *, sum(ifnull(runs_batter, 0)) OVER knock AS score, count() OVER knock AS balls_taken
    FROM {ball_records}
    WHERE batter IS NOT NULL
    WINDOW knock AS (PARTITION BY match_id, innings, batter ORDER BY over_number, delivery_number)
),
reached AS (
    SELECT match_id, innings, batter, milestone, over_number, delivery_number, balls_taken
    FROM progress JOIN (VALUES (50), (100)) AS marks(milestone) ON score >= milestone
    QUALIFY row_number() OVER (PARTITION BY match_id, innings, batter, milestone ORDER BY balls_taken) = 1
)
SELECT *, rank() OVER (PARTITION BY milestone ORDER BY balls_taken) AS speed_rank FROM reached
