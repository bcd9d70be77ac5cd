SELECT season_id, id, first_name, second_name, full_name, team_id, position FROM player_entries
