SELECT *
FROM (SELECT season_id, gameweek, id, total_points FROM stat_entries)
LEFT JOIN player_snapshot USING (season_id, id)
