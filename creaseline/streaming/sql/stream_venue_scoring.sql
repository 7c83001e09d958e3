WITH entries AS (
    SELECT *, to_timestamp(600 * (floor(epoch_us(bowled_at) / 600e6) - unnest([0, 1, 2]))) AS period_start
    FROM {latest_messages}
    WHERE bowled_at IS NOT NULL
)
SELECT venue, period_start, count() AS balls, sum(ifnull(runs_total, 0))::BIGINT AS runs, count(wicket_kind) AS wickets
FROM entries LEFT JOIN (SELECT match_id, venue FROM {match_records}) USING (match_id)
GROUP BY ALL
