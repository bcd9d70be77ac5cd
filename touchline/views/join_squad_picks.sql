SELECT season_id, gameweek, id, my_team_position, multiplier, is_captain, is_vice_captain
FROM stat_entries LEFT JOIN my_picks USING (season_id, gameweek, id)
