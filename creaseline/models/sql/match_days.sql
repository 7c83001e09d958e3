WITH days AS (
    SELECT DISTINCT match_id, try_cast(written AS DATE) AS match_day
    FROM (SELECT match_id, unnest([*COLUMNS('^dates_')]) AS written FROM raw_deliveries)
    WHERE match_id IS NOT NULL AND written SIMILAR TO '\d{4}-\d\d-\d\d' AND written >= '0001' AND match_day IS NOT NULL
)
SELECT
    *,
    strftime(match_day, '%Y%m%d')::INT AS date_key,
    (rank() OVER (PARTITION BY match_id ORDER BY match_day))::INT AS day_number,
    (count() OVER (PARTITION BY match_id))::INT AS days_in_match
FROM days
