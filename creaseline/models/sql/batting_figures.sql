-- Rates are nudged away from zero before rounding, since a double can lie just short of an exact half.
SELECT
    match_id, match_date_key, batting_team_id, batter_id,
    sum(runs_batter)::BIGINT AS total_runs,
    count() AS balls_faced,
    count() FILTER (runs_batter = 4) AS fours,
    count() FILTER (runs_batter = 6) AS sixes,
    sign(count() FILTER (is_wicket AND wicket_player_out_id = batter_id))::INT AS is_out,
    round(100 * total_runs / balls_faced * (1 + 1e-14), 2) AS strike_rate,
    (total_runs >= 100) IS TRUE AS scored_hundred,
    (total_runs BETWEEN 50 AND 99) IS TRUE AS scored_fifty
FROM {counted_deliveries}
GROUP BY match_id, match_date_key, batting_team_id, batter_id
HAVING batter_id IS NOT NULL
