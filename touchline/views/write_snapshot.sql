SELECT season_id, count(*) AS stored_rows FROM player_snapshot GROUP BY ALL
