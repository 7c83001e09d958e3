-- One row per null-free ball key, with each column's greatest value and what the rules make of it.
WITH merged AS (
    SELECT max(COLUMNS(*))
    FROM raw_deliveries
    WHERE COLUMNS(['match_id', 'innings', 'over_number', 'delivery_number']) IS NOT NULL
    GROUP BY match_id, innings, over_number, delivery_number
)
SELECT
    *,
    (extras_wides > 0 OR extras_noballs > 0) IS NOT TRUE AS is_legal,
    (wicket_kind NOT IN ('run out', 'retired hurt', 'obstructing the field', 'retired out')) IS TRUE AS is_strike
FROM merged
