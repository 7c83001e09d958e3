WITH later AS MATERIALIZED {later_source}
SELECT * FROM {dim_teams: raw_deliveries=later}
