WITH bowled AS MATERIALIZED (
    SELECT match_id, innings, over_number, sum(ifnull(runs_total, 0))::BIGINT AS runs, count(wicket_kind) AS wickets
    FROM {ball_records}
    GROUP BY ALL
)
SELECT
    *,
    (sum(runs) OVER so_far)::BIGINT AS score,
    (sum(wickets) OVER so_far)::BIGINT AS wickets_down,
    score - (
        SELECT sum(if(setting.over_number <= bowled.over_number, setting.runs, 0))::BIGINT
        FROM bowled AS setting
        WHERE setting.match_id = bowled.match_id AND setting.innings = 1 AND bowled.innings = 2
    ) AS runs_ahead
FROM bowled
WINDOW so_far AS (PARTITION BY match_id, innings ORDER BY over_number)
