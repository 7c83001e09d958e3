SELECT match_id, max(match_date) AS match_date, count() AS deliveries FROM {stage_deliveries} GROUP BY ALL
