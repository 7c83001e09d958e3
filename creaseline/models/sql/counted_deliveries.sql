-- Each fact row once per row of its match, under that row's date.
SELECT fact.* REPLACE (matches.match_date_key AS match_date_key)
FROM {credited_deliveries} AS fact
JOIN {dim_matches} AS matches USING (match_id)
