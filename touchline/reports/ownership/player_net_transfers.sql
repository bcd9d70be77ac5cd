SELECT season_id, gameweek, id,
       count(*) FILTER (direction = 'in') AS bought, count(*) FILTER (direction = 'out') AS sold,
       count(*) FILTER (direction = 'kept') AS kept, bought - sold AS net,
       coalesce(max(points), 0) AS previous_points
FROM moves
LEFT JOIN (SELECT season_id, gameweek AS previous_gameweek, id, points FROM lines)
    USING (season_id, previous_gameweek, id)
WHERE previous_gameweek = gameweek - 1
GROUP BY season_id, gameweek, id
