SELECT season_id, id, first_name, second_name, team_id AS team, position AS element_type, now_cost
FROM player_entries
