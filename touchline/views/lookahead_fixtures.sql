SELECT * EXCLUDE (team_to_play) FROM sides_ahead
