SELECT match_id, innings, over_number, delivery_number, sum(copies)::BIGINT AS n_records, count() AS n_versions
FROM (SELECT *, count() AS copies FROM raw_deliveries GROUP BY ALL)
WHERE COLUMNS(['match_id', 'innings', 'over_number', 'delivery_number']) IS NOT NULL
GROUP BY ALL
HAVING n_records > 1
