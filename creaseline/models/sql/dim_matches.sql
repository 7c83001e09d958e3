WITH teams AS {dim_teams},
versions AS (SELECT *, NULL AS innings, NULL AS over_in_innings, NULL AS delivery_in_over FROM {distinct_rows})
SELECT
    match_id, event_id, match_date_key, venue_id,
    first_team.team_id AS team1_id, second_team.team_id AS team2_id,
    toss_team.team_id AS toss_winner_team_id, winning_team.team_id AS winner_team_id,
    player_of_match_id, umpire_1_id, umpire_2_id,
    tv_umpires_id AS tv_umpire_id, match_referees_id AS match_referee_id, reserve_umpires_id AS reserve_umpire_id,
    match_number, event_stage, match_type_number,
    toss_decision, match_result, won_by_runs, won_by_wickets, result_method
FROM {hashed_deliveries: stage_deliveries=versions}
LEFT JOIN {dim_events} ON event_id = event_hash
LEFT JOIN {dim_venues} ON venue_id = venue_hash
LEFT JOIN teams AS first_team ON first_team.team_id = first_hash
LEFT JOIN teams AS second_team ON second_team.team_id = second_hash
LEFT JOIN teams AS toss_team ON toss_team.team_id = toss_hash
LEFT JOIN teams AS winning_team ON winning_team.team_id = winner_hash
