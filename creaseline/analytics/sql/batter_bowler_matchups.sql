WITH duels AS (
    SELECT
        batter_id,
        bowler_id,
        count(DISTINCT match_id) AS matches,
        count() AS balls,
        sum(ifnull(runs_batter, 0))::BIGINT AS runs,
        count() FILTER (runs_total = 0) AS dot_balls,
        count() FILTER (runs_batter = 4) AS fours,
        count() FILTER (runs_batter = 6) AS sixes,
        count() FILTER (is_strike AND wicket_player_out_id = batter_id) AS dismissals
    FROM {credited_deliveries}
    WHERE batter_id IS NOT NULL AND bowler_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    round(100 * runs / balls * (1 + 1e-14), 2) AS strike_rate,
    round(100 * sum(runs) OVER elsewhere / sum(balls) OVER elsewhere * (1 + 1e-14), 2) AS strike_rate_elsewhere
FROM duels
WINDOW elsewhere AS (
    PARTITION BY batter_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
