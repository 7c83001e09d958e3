WITH scores AS (
    SELECT venue, match_id, innings, batter, count() AS balls, sum(ifnull(runs_batter, 0))::BIGINT AS runs
    FROM {ball_records}
    WHERE innings IN (1, 2) AND venue IS NOT NULL AND batter IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    balls * sum(runs) OVER (PARTITION BY venue) / sum(balls) OVER (PARTITION BY venue) AS par_runs,
    rank() OVER (PARTITION BY venue ORDER BY runs DESC) AS venue_rank,
    cume_dist() OVER (PARTITION BY venue ORDER BY runs) AS venue_percentile
FROM scores
