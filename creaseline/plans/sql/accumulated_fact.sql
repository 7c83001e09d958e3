-- The fact after a second warehouse run, whose new rows look events up in the accumulated dimension.
WITH later AS MATERIALIZED {later_source},
all_events AS MATERIALIZED {dim_events_incremental},
first_load AS MATERIALIZED {fct_deliveries}
SELECT * FROM first_load
UNION ALL
SELECT * FROM {fct_deliveries: raw_deliveries=later dim_events=all_events} ANTI JOIN first_load USING (delivery_key)
