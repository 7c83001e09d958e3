SELECT match_id, innings, over_in_innings, delivery_in_over, wicket_kind, wicket_kind IS NOT NULL AS is_wicket
FROM {stage_deliveries}
