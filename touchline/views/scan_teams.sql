SELECT season_id, team_id AS id, team_name AS name FROM team_entries
