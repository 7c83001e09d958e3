SELECT match_id, innings, over_number, delivery_number, batter, bowler, runs_total
FROM raw_deliveries_next AS sent
WHERE NOT EXISTS (
    FROM raw_deliveries AS held
    WHERE [held.match_id, held.innings, held.over_number, held.delivery_number]
        IS NOT DISTINCT FROM [sent.match_id, sent.innings, sent.over_number, sent.delivery_number]
)
