WITH later AS MATERIALIZED {later_source}, first_load AS {dim_venues}
SELECT * FROM first_load
UNION ALL
SELECT * FROM {dim_venues: raw_deliveries=later} ANTI JOIN first_load USING (venue_id)
