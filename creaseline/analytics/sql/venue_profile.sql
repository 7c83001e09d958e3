WITH totals AS (
    SELECT match_id, sum(ifnull(runs_total, 0))::BIGINT AS total FROM {ball_records} WHERE innings = 1 GROUP BY ALL
)
SELECT
    venue, city, match_type,
    count() AS matches,
    count(winner) AS decided,
    count() FILTER (winner = team_2) AS chasing_wins,
    count() FILTER (winner = toss_winner) AS toss_winner_wins,
    avg(total) AS mean_first_total,
    median(total) AS median_first_total,
    max(total) AS highest_first_total
FROM {match_records} LEFT JOIN totals USING (match_id)
WHERE venue IS NOT NULL
GROUP BY ALL
