WITH cleaned AS (
    SELECT * EXCLUDE (dates_2, dates_3, dates_4, dates_5, dates_6) REPLACE (
        if(dates_1 SIMILAR TO '\d{4}-\d\d-\d\d' AND dates_1 >= '0001', try_cast(dates_1 AS DATE), NULL) AS dates_1,
        powerplay IS TRUE AS powerplay,
        review_umpires_call IS TRUE AS review_umpires_call
    )
    FROM {raw_deliveries}
)
SELECT * RENAME (
    over_number AS over_in_innings, delivery_number AS delivery_in_over, dates_1 AS match_date,
    winner AS match_winner, by_wickets AS won_by_wickets, by_runs AS won_by_runs, method AS result_method,
    overs AS overs_limit, powerplay AS is_powerplay, super_over AS is_super_over,
    review_umpires_call AS is_review_umpires_call
)
FROM cleaned
