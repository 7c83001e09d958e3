-- The 24 roster slots of every source row, filled or not.
SELECT
    match_id, dates_1, event_name, 1 AS side, unnest(range(1, 13))::INT AS slot, team_1 AS team_name,
    unnest([*COLUMNS('^team_1_player_\d+_id$')]) AS player_id, unnest([*COLUMNS('^team_1_player_\d+$')]) AS player_name
FROM {raw_deliveries}
UNION
SELECT
    match_id, dates_1, event_name, 2, unnest(range(1, 13))::INT, team_2,
    unnest([*COLUMNS('^team_2_player_\d+_id$')]), unnest([*COLUMNS('^team_2_player_\d+$')])
FROM {raw_deliveries}
