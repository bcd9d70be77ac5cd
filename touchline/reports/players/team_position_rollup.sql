SELECT season_id, grouping(team_id, position, gameweek)::INTEGER AS grain,
       team_id, position, gameweek, count(*) AS lines,
       count(DISTINCT id) FILTER (minutes > 0) AS players_used,
       sum(points)::BIGINT AS total_points,
       sum(coalesce(goals_scored, 0))::BIGINT AS goals_scored,
       sum(coalesce(expected_goals, 0)) AS expected_goals
FROM lines LEFT JOIN players USING (season_id, id)
GROUP BY season_id, CUBE (team_id, position, gameweek)
