SELECT DISTINCT
    match_id, match_date, venue, city,
    event_name, season, match_type, gender, overs_limit, team_type, balls_per_over,
    team_1, team_2, toss_winner, match_winner,
    player_of_match_id, umpire_1_id, umpire_2_id, tv_umpires_id, match_referees_id, reserve_umpires_id,
    match_number, event_stage, match_type_number,
    toss_decision, match_result, won_by_runs, won_by_wickets, result_method
FROM {stage_deliveries}
