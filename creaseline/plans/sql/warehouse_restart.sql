WITH later AS MATERIALIZED {later_source},
all_events AS MATERIALIZED {dim_events_incremental},
all_deliveries AS MATERIALIZED {accumulated_fact}
SELECT model, first_run.row_count AS rows_before, second_run.row_count AS rows_after
FROM {warehouse_full_build} AS first_run
JOIN {warehouse_full_build: raw_deliveries=later dim_events=all_events fct_deliveries=all_deliveries} AS second_run
USING (model)
