WITH scores AS MATERIALIZED (
    SELECT
        batter_id,
        match_id,
        strptime(lpad(min(match_date_key)::TEXT, 8, '0'), '%Y%m%d')::DATE AS match_date,
        sum(ifnull(total_runs, 0))::BIGINT AS runs
    FROM {batting_figures}
    WHERE batting_team_id IS NOT NULL AND match_date_key IS NOT NULL
    GROUP BY ALL
)
SELECT
    today.*,
    count(past.runs) AS prior_matches,
    ifnull(sum(past.runs), 0)::BIGINT AS prior_runs,
    list_avg(list(past.runs ORDER BY past.match_date DESC, past.match_id DESC)[:5]) AS last5_mean_runs,
    (today.match_date - max(past.match_date))::INT AS days_since_last
FROM scores AS today
LEFT JOIN scores AS past ON past.batter_id = today.batter_id AND past.match_date < today.match_date
GROUP BY today.batter_id, today.match_id, today.match_date, today.runs
