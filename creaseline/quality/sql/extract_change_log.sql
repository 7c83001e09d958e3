WITH sent AS (
    SELECT match_id, innings, over_number, delivery_number FROM raw_deliveries_next
    WHERE COLUMNS(['match_id', 'innings', 'over_number', 'delivery_number']) IS NOT NULL
),
balls AS (
    SELECT
        is_new, match_id, innings, over_number, delivery_number,
        max(COLUMNS(* EXCLUDE (is_new, match_id, innings, over_number, delivery_number)))::TEXT
    FROM (SELECT false AS is_new, * FROM raw_deliveries UNION ALL SELECT true, * FROM raw_deliveries_next)
    SEMI JOIN sent USING (match_id, innings, over_number, delivery_number)
    GROUP BY ALL
),
cells AS (
    SELECT match_id, innings, over_number, delivery_number, column_name, list(content) AS contents
    FROM balls UNPIVOT INCLUDE NULLS (
        content FOR column_name IN (COLUMNS(* EXCLUDE (is_new, match_id, innings, over_number, delivery_number)))
    )
    GROUP BY ALL
),
compared AS (
    SELECT
        match_id, innings, over_number, delivery_number,
        max(len(contents)) AS sides,
        string_agg(column_name, ',' ORDER BY column_name) FILTER (contents[1] IS DISTINCT FROM contents[-1])
            AS changed_columns
    FROM cells
    GROUP BY ALL
)
SELECT
    match_id, innings, over_number, delivery_number,
    CASE
        WHEN NOT EXISTS (FROM raw_deliveries AS held WHERE held.match_id = compared.match_id) THEN 'new_match'
        WHEN sides = 1 THEN 'late_ball'
        WHEN changed_columns IS NULL THEN 'unchanged'
        ELSE 'corrected'
    END AS change_type,
    changed_columns
FROM compared
