SELECT
    match_id,
    count() AS notices,
    min(withdrawn_at) AS first_withdrawn_at,
    first(reason ORDER BY withdrawn_at DESC, reason DESC NULLS LAST) AS latest_reason,
    (SELECT count() FROM raw_deliveries WHERE match_id = notice.match_id) AS source_rows,
    (SELECT count() FROM raw_deliveries_next WHERE match_id = notice.match_id) AS extract_rows
FROM withdrawn_matches AS notice
GROUP BY match_id
