WITH rosters AS (
    SELECT
        match_id, [team_1, team_2] AS teams,
        [*COLUMNS('^team_1_player_\d+$')] AS first_roster, [*COLUMNS('^team_2_player_\d+$')] AS second_roster
    FROM {match_records}
)
SELECT
    match_id,
    innings,
    count(DISTINCT batter) FILTER (list_contains(first_roster, batter)) AS side1_batters,
    count(DISTINCT batter) FILTER (list_contains(second_roster, batter)) AS side2_batters,
    CASE sign(side1_batters - side2_batters) WHEN 1 THEN 1 WHEN -1 THEN 2 END AS inferred_side,
    any_value(teams)[inferred_side] AS inferred_team,
    CASE WHEN innings IN (1, 2) THEN inferred_side = innings END AS agrees
FROM raw_deliveries JOIN rosters USING (match_id)
WHERE innings IS NOT NULL
GROUP BY match_id, innings
