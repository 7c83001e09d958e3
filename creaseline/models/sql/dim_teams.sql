SELECT DISTINCT * FROM (
    SELECT
        unnest([first_hash, second_hash, toss_hash, winner_hash]) AS team_id,
        unnest([team_1, team_2, toss_winner, match_winner]) AS team_name,
        team_type
    FROM {hashed_deliveries}
)
WHERE team_name IS NOT NULL
