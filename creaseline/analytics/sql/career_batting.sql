WITH knocks AS (
    SELECT * EXCLUDE (batter_name), min(batter_name) AS name
    FROM {batting_scorecard} WHERE batting_team_id IS NOT NULL GROUP BY ALL
)
SELECT
    batter_id,
    min(name) AS batter_name,
    count() AS innings,
    sum(is_out)::BIGINT AS dismissals,
    sum(ifnull(total_runs, 0))::BIGINT AS runs,
    sum(balls_faced)::BIGINT AS balls,
    sum(fours)::BIGINT AS fours,
    sum(sixes)::BIGINT AS sixes,
    max(ifnull(total_runs, 0)) AS highest_score,
    count() FILTER (scored_hundred) AS hundreds,
    count() FILTER (scored_fifty) AS fifties,
    round(runs / nullif(dismissals, 0) * (1 + 1e-14), 2) AS batting_average,
    round(100 * runs / balls * (1 + 1e-14), 2) AS strike_rate
FROM knocks
GROUP BY batter_id
