WITH counts(model, materialization, row_count, column_count) AS (
    SELECT 'stage_deliveries', 'view', count(), 115 FROM {stage_deliveries}
    UNION ALL SELECT 'dim_events', 'incremental', count(), 8 FROM {dim_events}
    UNION ALL SELECT 'dim_teams', 'table', count(), 3 FROM {dim_teams}
    UNION ALL SELECT 'dim_venues', 'table', count(), 3 FROM {dim_venues}
    UNION ALL SELECT 'dim_players', 'table', count(), 2 FROM {dim_players}
    UNION ALL SELECT 'dim_officials', 'table', count(), 3 FROM {dim_officials}
    UNION ALL SELECT 'dim_matches', 'table', count(), 22 FROM {dim_matches}
    UNION ALL SELECT 'dim_dates', 'view', count(), 11 FROM {dim_dates}
    UNION ALL SELECT 'fct_deliveries', 'incremental', count(), 36 FROM {fct_deliveries}
    UNION ALL SELECT 'batting_scorecard', 'view', count(), 13 FROM {batting_scorecard}
    UNION ALL SELECT 'bowling_scorecard', 'view', count(), 17 FROM {bowling_scorecard}
    UNION ALL SELECT 'player_match_performance', 'table', count(), 42 FROM {player_match_performance}
)
SELECT * FROM counts
