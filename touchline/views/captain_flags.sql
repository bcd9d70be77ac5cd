SELECT * EXCLUDE (my_team_position, multiplier) FROM picks
