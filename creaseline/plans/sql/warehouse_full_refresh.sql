WITH later AS MATERIALIZED {later_source}
SELECT * FROM {fct_deliveries: raw_deliveries=later}
