SELECT player_snapshot.*, title FROM player_snapshot JOIN seasons USING (season_id)
