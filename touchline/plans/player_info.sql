SELECT * FROM player_snapshot
