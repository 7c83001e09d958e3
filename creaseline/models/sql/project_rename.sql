SELECT
    match_id, innings, over_in_innings, delivery_in_over, match_date, match_winner, won_by_wickets, won_by_runs,
    result_method, overs_limit, is_powerplay, is_super_over, is_review_umpires_call
FROM {stage_deliveries}
