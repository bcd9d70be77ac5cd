SELECT * FROM summary JOIN chosen_gameweeks USING (season_id, gameweek)
