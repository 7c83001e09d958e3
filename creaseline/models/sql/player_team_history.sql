WITH dated AS (SELECT * FROM {match_records} WHERE match_date IS NOT NULL),
appearances AS (
    SELECT DISTINCT player_id, event_name, try_cast(dates_1 AS DATE) AS day, match_id, team_name
    FROM {roster_slots: raw_deliveries=dated}
    WHERE player_id IS NOT NULL AND team_name IS NOT NULL
),
flagged AS (
    SELECT *, team_name IS DISTINCT FROM lag(team_name) OVER career AS has_moved
    FROM appearances WINDOW career AS (PARTITION BY player_id, event_name ORDER BY day, match_id, team_name)
),
numbered AS (
    SELECT *, (sum(has_moved::INT) OVER career)::INT AS spell_number
    FROM flagged WINDOW career AS (PARTITION BY player_id, event_name ORDER BY day, match_id, team_name)
)
SELECT
    player_id, event_name, spell_number, team_name,
    min(day) AS valid_from,
    lead(min(day)) OVER (PARTITION BY player_id, event_name ORDER BY spell_number) AS valid_to,
    valid_to IS NULL AS is_current,
    count() AS matches
FROM numbered
GROUP BY player_id, event_name, spell_number, team_name
