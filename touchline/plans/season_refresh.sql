SELECT s.season_id,
       (SELECT count(*) FROM player_snapshot p WHERE p.season_id = s.season_id) AS snapshot_rows,
       count(gameweek) AS stored_rows, count(gameweek) AS published_rows,
       count(DISTINCT gameweek) AS gameweeks, max(gameweek) AS last_gameweek
FROM seasons s LEFT JOIN summary USING (season_id)
GROUP BY s.season_id
