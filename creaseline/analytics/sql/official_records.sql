WITH duties AS (
    SELECT
        match_id, review_decision,
        [match_id, innings, over_number, delivery_number] AS ball,
        unnest([umpire_1_id, umpire_2_id, tv_umpires_id, reserve_umpires_id, match_referees_id]) AS official_id,
        unnest(['umpire', 'umpire', 'tv', 'reserve', 'referee']) AS duty,
        unnest([umpire_1, umpire_2]) = review_umpire AND list_count(ball) = 4 AS is_reviewed
    FROM raw_deliveries
    WHERE match_id IS NOT NULL
)
SELECT
    official_id,
    count(DISTINCT match_id) FILTER (duty = 'umpire') AS umpire_matches,
    count(DISTINCT match_id) FILTER (duty = 'tv') AS tv_matches,
    count(DISTINCT match_id) FILTER (duty = 'reserve') AS reserve_matches,
    count(DISTINCT match_id) FILTER (duty = 'referee') AS referee_matches,
    count(DISTINCT ball) FILTER (is_reviewed) AS reviews,
    count(DISTINCT ball) FILTER (is_reviewed AND review_decision = 'upheld') AS overturned,
    overturned / nullif(reviews, 0) AS overturn_rate
FROM duties
WHERE official_id IS NOT NULL
GROUP BY official_id
