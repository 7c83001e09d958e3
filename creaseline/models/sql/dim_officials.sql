SELECT DISTINCT * EXCLUDE (match_id) FROM {unpivot_officials}
