SELECT season_id, gameweek, id, NULL::INTEGER AS my_team_position, NULL::INTEGER AS multiplier,
       NULL::INTEGER AS is_captain, NULL::INTEGER AS is_vice_captain
FROM stat_entries ANTI JOIN my_picks USING (season_id, gameweek)
