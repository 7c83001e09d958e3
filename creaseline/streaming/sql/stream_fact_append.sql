WITH together AS MATERIALIZED (FROM raw_deliveries UNION ALL FROM raw_deliveries_next)
SELECT DISTINCT * FROM {fct_deliveries: raw_deliveries=together}
ANTI JOIN {hashed_deliveries} USING (delivery_key)
