WITH source AS (
    SELECT match_id, count() AS source_rows, sum(runs_batter) AS off_bat, sum(runs_total) AS in_all
    FROM raw_deliveries WHERE match_id IS NOT NULL GROUP BY ALL
)
SELECT
    match_id,
    source_rows,
    fact_rows,
    ifnull(off_bat, 0)::BIGINT AS source_batter_runs,
    ifnull(in_all, 0)::BIGINT AS source_total_runs,
    ifnull(batted, 0)::BIGINT AS batting_runs,
    ifnull(conceded, 0)::BIGINT AS bowling_runs,
    ifnull(shown, 0)::BIGINT AS mart_runs,
    [fact_rows, batting_runs, mart_runs, bowling_runs]
        = [source_rows, source_batter_runs, source_batter_runs, source_total_runs] AS is_balanced
FROM source
LEFT JOIN (SELECT match_id, count() AS fact_rows FROM {fct_deliveries} GROUP BY ALL) USING (match_id)
LEFT JOIN (SELECT match_id, sum(total_runs) AS batted FROM {batting_scorecard} GROUP BY ALL) USING (match_id)
LEFT JOIN (SELECT match_id, sum(runs_conceded) AS conceded FROM {bowling_scorecard} GROUP BY ALL) USING (match_id)
LEFT JOIN (SELECT match_id, sum(total_runs) AS shown FROM {player_match_performance} GROUP BY ALL) USING (match_id)
