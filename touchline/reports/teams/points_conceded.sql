WITH singles AS (
    SELECT season_id, event AS gameweek, team_id,
           max(team_against_id) AS team_against_id, max(venue) AS venue
    FROM sides GROUP BY ALL HAVING count(*) = 1
)
SELECT season_id, team_against_id, position, venue, count(DISTINCT gameweek) AS gameweeks,
       count(*) AS lines, sum(points)::BIGINT AS points, sum(points) / count(*) AS mean_points
FROM lines JOIN players USING (season_id, id) JOIN singles USING (season_id, gameweek, team_id)
WHERE minutes > 0 AND position IS NOT NULL AND team_against_id IS NOT NULL
GROUP BY ALL
