"""Model and column descriptions for the data catalog."""

MODEL_DESCRIPTIONS = {
    "stage_deliveries": "Every source row under the warehouse's names, with its date parsed and its flags filled in.",
    "dim_dates": "Every calendar day from the first match to the last.",
    "dim_events": "Every competition edition ever loaded, including those that have since left the source.",
    "dim_teams": "One row per team name and type.",
    "dim_venues": "One row per ground and city. A ground never given with a city has no row.",
    "dim_players": "One row per player id and name. Most players occur under their roster id and under their name.",
    "dim_officials": "One row per official's id, name and role.",
    "dim_matches": "One row per match, or per version of a match whose source rows disagree.",
    "fct_deliveries": "One row per recorded ball. Corrections and withdrawals reach it only by a full refresh.",
    "batting_scorecard": "Each batter's figures in each match. Wides count as balls faced.",
    "bowling_scorecard": "Each bowler's figures in each match. Every delivery is a ball, and every run is charged.",
    "player_match_performance": "Each player's batting and bowling in a match. Rows can repeat; do not sum them.",
}

# A column has the same meaning in every model that includes it.
COLUMN_DESCRIPTIONS = {
    "match_id": "The match, as the source numbers it.",
    "innings": "The innings, from 1. Innings 3 and 4 are a super over.",
    "over_in_innings": "The over within its innings, from 0.",
    "delivery_in_over": "The delivery within its over, from 1. Wides and no-balls take a number too.",
    "delivery_key": "Hash of match, innings, over and delivery. Resent rows share it.",
    "match_date": "The first day of the match; null if the source's text is no date.",
    "match_date_key": "The first day of the match as yyyyMMdd, which joins to dim_dates.date_key.",
    "date_key": "The day as the number yyyyMMdd.",
    "day_of_week_number": "The weekday, from 0 for Sunday.",
    "week_of_year": "The ISO week.",
    "event_id": "Hash of the seven attributes of a competition edition.",
    "team_id": "Hash of the team's name and type.",
    "venue_id": "Hash of the ground's name and city; null where either is unknown.",
    "player_id": "A registered id, or the player's name where only that is known.",
    "official_id": "The official's registered id.",
    "batting_team_id": "Team 1 in the first innings and team 2 in the second; null in a super over.",
    "bowling_team_id": "Team 2 in the first innings and team 1 in the second; null in a super over.",
    "batter_id": "The smallest id registered for the batter's name, so namesakes are merged.",
    "bowler_id": "The smallest id registered for the bowler's name, so namesakes are merged.",
    "is_wicket": "Whether any kind of wicket is recorded, a retirement included.",
    "is_out": "1 if the batter was dismissed on a ball that they faced, else 0.",
    "strike_rate": "Runs per hundred balls faced.",
    "overs_bowled_decimal": "Whole six-ball overs and a tenth per spare ball. It cannot be summed.",
    "wickets_taken": "Wickets other than run-outs, retirements and obstructing the field.",
    "economy_rate": "Runs conceded per six balls.",
    "bowling_average": "Runs conceded per wicket; null without wickets.",
    "bowling_strike_rate": "Balls bowled per wicket; null without wickets.",
    "is_winning_team_player": "Whether the player's team won; null if there is no winner or no team.",
}
