WITH later AS MATERIALIZED {later_source},
held AS MATERIALIZED {fct_deliveries_incremental},
rebuilt AS MATERIALIZED {fct_deliveries: raw_deliveries=later},
differing AS ((FROM held EXCEPT ALL FROM rebuilt) UNION (FROM rebuilt EXCEPT ALL FROM held))
SELECT
    delivery_key,
    match_id,
    if(max(weight) = 1, 'stale', 'orphaned') AS drift,
    count() FILTER (weight = -1) AS stored_rows,
    count() FILTER (weight = 1) AS rebuilt_rows,
    sum(weight * ifnull(runs_total, 0)::BIGINT)::BIGINT AS runs_difference
FROM (SELECT -1 AS weight, * FROM held UNION ALL SELECT 1, * FROM rebuilt)
SEMI JOIN differing USING (delivery_key)
GROUP BY ALL
