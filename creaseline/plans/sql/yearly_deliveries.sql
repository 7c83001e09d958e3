-- What compaction must leave as it is.
SELECT
    (match_date_key // 10000)::INT AS match_year,
    count() AS deliveries,
    count(DISTINCT delivery_key) AS delivery_keys,
    sum(ifnull(runs_total, 0))::BIGINT AS runs
FROM {fct_deliveries_incremental}
GROUP BY ALL
