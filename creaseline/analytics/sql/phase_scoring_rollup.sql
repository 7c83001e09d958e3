WITH balls AS (
    SELECT
        *,
        if(powerplay, 'powerplay', if(5 * over_number::BIGINT >= 4 * overs::BIGINT, 'death', 'middle')) AS stage,
        unnest([0, 1, 2, 3]) AS level
    FROM {ball_records}
    WHERE innings IN (1, 2)
)
SELECT
    level,
    if(level >= 1, event_name, NULL) AS event_name,
    if(level >= 2, season, NULL) AS season,
    if(level >= 3, stage, NULL) AS phase,
    count(DISTINCT match_id) AS matches,
    count() AS balls,
    sum(ifnull(runs_total, 0))::BIGINT AS runs,
    count(wicket_kind) AS wickets,
    count() FILTER (runs_batter IN (4, 6)) AS boundaries,
    6 * avg(ifnull(runs_total, 0)) AS run_rate
FROM balls
GROUP BY ALL
