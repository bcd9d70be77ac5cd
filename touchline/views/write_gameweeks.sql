SELECT season_id, gameweek, count(*) AS stored_rows FROM summary GROUP BY ALL
