SELECT season_id, gameweek, id, team_id,
       team_to_play_1, team_to_play_2, team_to_play_3, team_to_play_4, team_to_play_5
FROM stat_entries
LEFT JOIN player_snapshot USING (season_id, id)
LEFT JOIN ticker USING (season_id, gameweek, team_id)
