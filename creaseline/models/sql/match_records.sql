-- One row per match, with each column's greatest value and the date if it can be read.
SELECT *, if(dates_1 SIMILAR TO '\d{4}-\d\d-\d\d' AND dates_1 >= '0001', try_cast(dates_1 AS DATE), NULL) AS match_date
FROM (SELECT max(COLUMNS(*)) FROM raw_deliveries WHERE match_id IS NOT NULL GROUP BY match_id)
