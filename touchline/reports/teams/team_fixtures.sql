SELECT s.* EXCLUDE (goals_for, goals_against), t.team_name AS team_to_play, goals_for, goals_against
FROM sides s LEFT JOIN teams t ON t.season_id = s.season_id AND t.team_id = s.team_against_id
