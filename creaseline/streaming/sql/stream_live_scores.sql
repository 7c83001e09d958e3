SELECT
    match_id,
    innings,
    sum(ifnull(runs_total, 0))::BIGINT AS runs,
    count(wicket_kind) AS wickets,
    count() FILTER ((extras_wides > 0 OR extras_noballs > 0) IS NOT TRUE) AS legal_balls,
    max(over_number) AS last_over,
    last(delivery_number ORDER BY over_number, delivery_number) AS last_delivery
FROM {latest_messages}
GROUP BY ALL
