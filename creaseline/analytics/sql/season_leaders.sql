WITH regular AS MATERIALIZED (SELECT * FROM {credited_deliveries} WHERE innings IN (1, 2)),
totals(event_id, category, player_id, total) AS (
    SELECT event_id, 'runs', batter_id, sum(runs_batter)::BIGINT FROM regular GROUP BY ALL
    UNION ALL SELECT event_id, 'sixes', batter_id, count() FROM regular WHERE runs_batter = 6 GROUP BY ALL
    UNION ALL SELECT event_id, 'wickets', bowler_id, count() FROM regular WHERE is_strike GROUP BY ALL
)
SELECT
    event_id, event_name, season, category, player_id, total,
    (rank() OVER (PARTITION BY event_id, category ORDER BY total DESC))::INT AS position
FROM totals
LEFT JOIN (SELECT event_id, max(event_name) AS event_name, max(season) AS season FROM {dim_events} GROUP BY ALL)
USING (event_id)
WHERE player_id IS NOT NULL AND total > 0
QUALIFY position <= 10
