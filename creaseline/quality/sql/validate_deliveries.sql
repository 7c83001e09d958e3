WITH judged AS (
    SELECT
        match_id, innings, over_number, delivery_number,
        list_count([match_id, innings, over_number, delivery_number]) = 4 AS has_key,
        concat_ws(
            ',',
            CASE WHEN NOT has_key THEN 'missing_key' END,
            CASE WHEN has_key AND count() OVER (PARTITION BY match_id, innings, over_number, delivery_number) > 1
                THEN 'repeated_key' END,
            CASE WHEN batter || bowler || non_striker IS NULL THEN 'missing_player' END,
            CASE WHEN (dates_1 SIMILAR TO '\d{4}-\d\d-\d\d' AND try_cast(dates_1 AS DATE) >= '0001-01-01') IS NOT TRUE
                THEN 'bad_date' END,
            CASE WHEN (runs_batter >= 0 AND runs_extras >= 0 AND runs_batter::BIGINT + runs_extras = runs_total)
                IS NOT TRUE THEN 'bad_runs' END,
            CASE WHEN ifnull(runs_extras, 0) <> itemised THEN 'bad_extras' END,
            CASE WHEN list_count([wicket_kind, wicket_player_out]) = 1 THEN 'bad_wicket' END
        ) AS reasons
    FROM (SELECT *, list_sum([0, *COLUMNS('^extras_')]) AS itemised FROM raw_deliveries)
)
SELECT * EXCLUDE (has_key) FROM judged WHERE reasons <> ''
