WITH results AS (
    SELECT
        team, match_date, (winner = team) IS TRUE AS is_win,
        row_number() OVER (PARTITION BY team ORDER BY match_date, match_id) AS nth
    FROM (SELECT *, unnest(list_distinct([team_1, team_2])) AS team FROM {match_records})
    WHERE match_date IS NOT NULL
),
running AS (
    SELECT *, nth - max(if(is_win, 0, nth)) OVER (PARTITION BY team ORDER BY nth) AS streak FROM results
)
SELECT
    team,
    count() AS played,
    count() FILTER (is_win) AS won,
    max(streak) AS longest_streak,
    list(match_date ORDER BY nth)[first(nth - streak + 1 ORDER BY streak DESC, nth) FILTER (is_win)] AS streak_start,
    first(match_date ORDER BY streak DESC, nth) FILTER (is_win) AS streak_end,
    last(streak ORDER BY nth) AS current_streak
FROM running
GROUP BY team
