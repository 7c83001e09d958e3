-- The source after the next extract has replaced its balls and withdrawn matches have gone.
WITH merged AS (
    SELECT * FROM raw_deliveries
    ANTI JOIN raw_deliveries_next USING (match_id, innings, over_number, delivery_number)
    UNION ALL
    SELECT * FROM raw_deliveries_next
)
SELECT * FROM merged ANTI JOIN withdrawn_matches USING (match_id)
