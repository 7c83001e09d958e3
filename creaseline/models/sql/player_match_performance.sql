WITH shared_players AS MATERIALIZED {dim_players},
shared_matches AS MATERIALIZED {dim_matches},
team_names AS (SELECT team_id, team_name FROM {dim_teams}),
placed AS (
    SELECT
        *,
        performance,
        strptime(lpad(date_key::TEXT, 8, '0'), '%Y%m%d')::DATE AS match_date,
        [team2_id, team1_id][if(team_id = team1_id, 1, if(team_id = team2_id, 2, NULL))] AS opponent_team_id
    FROM {combine_performances: dim_players=shared_players dim_matches=shared_matches} AS performance
    LEFT JOIN shared_matches USING (match_id)
)
SELECT
    match_id, match_number, event_stage, match_date, year(match_date)::INT AS match_year,
    monthname(match_date) AS match_month, dayname(match_date) AS match_day_name,
    venue_name, city AS venue_city, event_name, season, match_type,
    player_id, player_name, team_id, team_name, opponent_team_id, opponent_team_name,
    performance.* EXCLUDE (match_id, player_id, team_id, date_key),
    match_result, winner_team_id, winner_team_name, team_id = winner_team_id AS is_winning_team_player
FROM placed
LEFT JOIN shared_players USING (player_id)
LEFT JOIN {dim_venues} USING (venue_id)
LEFT JOIN {dim_events} USING (event_id)
LEFT JOIN team_names USING (team_id)
LEFT JOIN team_names AS opponents(opponent_team_id, opponent_team_name) USING (opponent_team_id)
LEFT JOIN team_names AS winners(winner_team_id, winner_team_name) USING (winner_team_id)
