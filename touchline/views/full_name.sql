SELECT season_id, id, full_name FROM player_entries
