WITH later AS MATERIALIZED {later_source},
first_load AS MATERIALIZED {fct_deliveries},
recent AS MATERIALIZED (
    SELECT rebuilt.*
    FROM {fct_deliveries: raw_deliveries=later} AS rebuilt
    JOIN (SELECT max(match_date_key) AS mark FROM first_load) ON match_date_key >= mark
)
SELECT * FROM first_load ANTI JOIN recent USING (delivery_key)
UNION ALL
SELECT * FROM recent
