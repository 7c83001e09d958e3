WITH later AS MATERIALIZED {later_source}
SELECT * FROM {player_match_performance: raw_deliveries=later}
