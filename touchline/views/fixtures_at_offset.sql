SELECT season_id, gameweek, team_id, gw_to_play, team_to_play FROM sides_ahead WHERE gw_to_play = 1
