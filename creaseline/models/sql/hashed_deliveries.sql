-- Staged rows with every key that can be computed from the row itself.
WITH key_format AS (SELECT '_dbt_utils_surrogate_key_null_' AS blank)
SELECT
    staged.*,
    strftime(match_date, '%Y%m%d')::INT AS match_date_key,
    md5(concat_ws('-', ifnull(match_id::TEXT, blank), ifnull(innings::TEXT, blank),
        ifnull(over_in_innings::TEXT, blank), ifnull(delivery_in_over::TEXT, blank))) AS delivery_key,
    md5(concat_ws('-', ifnull(event_name, blank), ifnull(season, blank), ifnull(match_type, blank),
        ifnull(gender, blank), ifnull(overs_limit::TEXT, blank), ifnull(team_type, blank),
        ifnull(balls_per_over::TEXT, blank))) AS event_hash,
    md5(ifnull(venue, blank) || '-' || ifnull(city, blank)) AS venue_hash,
    md5(ifnull(team_1, blank) || '-' || ifnull(team_type, blank)) AS first_hash,
    md5(ifnull(team_2, blank) || '-' || ifnull(team_type, blank)) AS second_hash,
    md5(ifnull(toss_winner, blank) || '-' || ifnull(team_type, blank)) AS toss_hash,
    md5(ifnull(match_winner, blank) || '-' || ifnull(team_type, blank)) AS winner_hash
FROM {stage_deliveries} AS staged, key_format
