WITH totals AS (
    SELECT
        match_id, innings,
        sum(ifnull(runs_total, 0))::BIGINT AS runs, count() FILTER (wicket_kind <> 'retired hurt') AS wickets
    FROM {ball_records}
    GROUP BY ALL
)
SELECT
    match_id,
    setting.runs AS first_total,
    chasing.runs AS second_total,
    winner, by_runs, by_wickets,
    if(first_total > second_total, team_1, if(first_total < second_total, team_2, NULL)) AS implied_winner,
    nullif(greatest(first_total - second_total, 0), 0) AS implied_runs,
    CASE WHEN first_total < second_total THEN 10 - chasing.wickets END AS implied_wickets,
    CASE
        WHEN method IS NOT NULL OR match_result = 'no result' THEN 'not_decided_by_runs'
        WHEN first_total + second_total IS NULL THEN 'innings_missing'
        WHEN winner IS DISTINCT FROM implied_winner THEN 'other_winner'
        WHEN [by_runs, by_wickets] IS DISTINCT FROM [implied_runs, implied_wickets] THEN 'other_margin'
        ELSE 'agrees'
    END AS verdict
FROM {match_records}
LEFT JOIN (FROM totals WHERE innings = 1) AS setting USING (match_id)
LEFT JOIN (FROM totals WHERE innings = 2) AS chasing USING (match_id)
