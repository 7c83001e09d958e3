WITH later AS MATERIALIZED {later_source}, first_load AS MATERIALIZED {fct_deliveries}
SELECT * FROM first_load
UNION ALL
SELECT * FROM {fct_deliveries: raw_deliveries=later} ANTI JOIN first_load USING (delivery_key)
