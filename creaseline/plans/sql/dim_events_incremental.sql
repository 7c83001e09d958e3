WITH later AS MATERIALIZED {later_source}, first_load AS {dim_events}
SELECT * FROM first_load
UNION ALL
SELECT * FROM {dim_events: raw_deliveries=later} ANTI JOIN first_load USING (event_id)
