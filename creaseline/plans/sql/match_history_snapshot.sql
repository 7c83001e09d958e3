-- A version has one row for each unbroken series of runs that hold it.
WITH later AS MATERIALIZED {later_source},
reinstated AS MATERIALIZED (
    SELECT * FROM raw_deliveries ANTI JOIN raw_deliveries_next USING (match_id, innings, over_number, delivery_number)
    UNION ALL
    SELECT * FROM raw_deliveries_next
),
seen AS MATERIALIZED (
    SELECT 1 AS run, match_id, edition FROM {dim_matches} AS edition
    UNION SELECT 2, match_id, edition FROM {dim_matches: raw_deliveries=later} AS edition
    UNION SELECT 3, match_id, edition FROM {dim_matches: raw_deliveries=reinstated} AS edition
),
series AS (
    SELECT match_id AS id, edition, min(run) AS valid_from_run, nullif(max(run) + 1, 4) AS valid_to_run
    FROM (SELECT *, run - row_number() OVER (PARTITION BY edition ORDER BY run) AS runs_missed FROM seen)
    WHERE match_id IS NOT NULL
    GROUP BY match_id, edition, runs_missed
)
SELECT unnest(edition), valid_from_run, valid_to_run,
    CASE WHEN EXISTS (FROM seen WHERE match_id = id AND run = valid_to_run) THEN 'changed'
         WHEN valid_to_run IS NOT NULL THEN 'removed' END AS end_reason
FROM series
