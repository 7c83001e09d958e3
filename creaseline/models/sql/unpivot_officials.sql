SELECT DISTINCT * FROM (
    SELECT
        match_id,
        unnest([match_referees_id, reserve_umpires_id, tv_umpires_id, umpire_1_id, umpire_2_id]) AS official_id,
        unnest([match_referees, reserve_umpires, tv_umpires, umpire_1, umpire_2]) AS official_name,
        unnest(['Referee', 'Reserve Umpire', 'TV Umpire', 'Umpire', 'Umpire']) AS official_role
    FROM {raw_deliveries}
)
WHERE official_id IS NOT NULL
