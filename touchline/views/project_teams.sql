SELECT season_id, team_id, team_name FROM team_entries
