SELECT match_id, match_date_key, innings, count() AS deliveries FROM {counted_deliveries} GROUP BY ALL
