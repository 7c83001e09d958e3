WITH versions AS (
    SELECT
        match_id,
        count() AS copies,
        COLUMNS(lambda name: NOT regexp_matches(name, '^(match_id|innings|over_number|delivery_number|batter|bowler'
            || '|non_striker|powerplay|super_over|.*_remaining|(runs|wicket|extras|review|replacement)_.*)$'))::TEXT
    FROM raw_deliveries
    WHERE match_id IS NOT NULL
    GROUP BY ALL
),
tallies AS (
    SELECT match_id, column_name, content, sum(copies)::BIGINT AS copies
    FROM versions UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (match_id, copies))))
    GROUP BY ALL
)
SELECT
    match_id,
    column_name,
    count() AS distinct_values,
    first(content ORDER BY copies DESC, content NULLS LAST) AS majority_value,
    max(copies) AS majority_rows,
    sum(copies)::BIGINT AS match_rows
FROM tallies
GROUP BY ALL
HAVING distinct_values > 1
