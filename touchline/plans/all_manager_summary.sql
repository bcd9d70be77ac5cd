SELECT season_id, manager_id, id, gameweek, minutes, total_points, full_name, team_id, position,
       team_name, my_team_position, multiplier, is_captain, is_vice_captain,
       team_to_play_1, team_to_play_2, team_to_play_3, team_to_play_4, team_to_play_5
FROM described_entries JOIN picks USING (season_id, gameweek, id)
