SELECT * EXCLUDE (goals_for, goals_against) FROM sides
