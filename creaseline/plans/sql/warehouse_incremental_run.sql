WITH later AS MATERIALIZED {later_source},
all_events AS MATERIALIZED {dim_events_incremental},
all_deliveries AS MATERIALIZED {accumulated_fact}
SELECT * FROM {player_match_performance: raw_deliveries=later dim_events=all_events fct_deliveries=all_deliveries}
