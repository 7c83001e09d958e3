WITH balls AS MATERIALIZED {ball_records},
arrivals AS (
    SELECT match_id, innings, player, min([over_number, delivery_number, crease_end]) AS arrival
    FROM (SELECT *, unnest([batter, non_striker]) AS player, unnest([1, 2]) AS crease_end FROM balls)
    WHERE player IS NOT NULL
    GROUP BY ALL
),
scoring AS (
    SELECT
        match_id, innings, batter AS player,
        sum(runs_batter) AS scored, count() FILTER ((extras_wides > 0) IS NOT TRUE) AS faced
    FROM balls GROUP BY ALL
),
exits AS (
    SELECT
        match_id, innings, wicket_player_out AS player,
        last(wicket_kind ORDER BY over_number, delivery_number) AS dismissal_kind
    FROM balls WHERE wicket_kind IS NOT NULL GROUP BY ALL
)
SELECT
    match_id, innings, player,
    (rank() OVER (PARTITION BY match_id, innings ORDER BY arrival))::INT AS batting_position,
    ifnull(scored, 0)::BIGINT AS runs,
    ifnull(faced, 0) AS balls_faced,
    dismissal_kind,
    (dismissal_kind <> 'retired hurt') IS TRUE AS is_out
FROM arrivals
LEFT JOIN scoring USING (match_id, innings, player)
LEFT JOIN exits USING (match_id, innings, player)
