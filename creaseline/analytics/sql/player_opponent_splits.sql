WITH appearances AS (
    SELECT
        player_id, opponent_team_id, match_id,
        ifnull(max(total_runs), 0) AS scored, ifnull(max(wickets_taken), 0) AS taken,
        bool_or(is_winning_team_player) AS won
    FROM {player_match_performance}
    WHERE opponent_team_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    player_id,
    opponent_team_id,
    count() AS matches,
    count() FILTER (won) AS wins,
    sum(scored)::BIGINT AS runs,
    sum(taken)::BIGINT AS wickets,
    ifnull(sum(scored) FILTER (won), 0)::BIGINT AS runs_in_wins,
    count() FILTER (scored >= 30 AND taken >= 2) AS all_round_matches
FROM appearances
GROUP BY ALL
