SELECT match_id, innings, over_in_innings, delivery_in_over, is_powerplay, is_review_umpires_call, is_super_over
FROM {stage_deliveries}
