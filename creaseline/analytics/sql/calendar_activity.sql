WITH days AS (
    SELECT
        date_key, full_date,
        count(DISTINCT match_id) AS matches, count(delivery_key) AS deliveries,
        sum(ifnull(runs_total, 0))::BIGINT AS runs
    FROM {dim_dates} LEFT JOIN {fct_deliveries} ON match_date_key = date_key
    GROUP BY ALL
)
SELECT
    *,
    (sum(matches) OVER (ORDER BY full_date ROWS 6 PRECEDING))::BIGINT AS matches_last_7_days,
    (full_date - max(full_date) FILTER (deliveries > 0) OVER (ORDER BY full_date))::INT AS idle_days
FROM days
