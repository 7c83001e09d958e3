SELECT DISTINCT
    match_id,
    dates_1,
    if(dates_1 SIMILAR TO '\d{4}-\d\d-\d\d' AND dates_1 >= '0001', try_cast(dates_1 AS DATE), NULL) AS match_date
FROM raw_deliveries
