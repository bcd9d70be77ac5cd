SELECT season_id, id, full_name, position, team_name, now_cost,
       count(*) AS gameweeks, count(*) FILTER (minutes > 0) AS appearances,
       sum(coalesce(minutes, 0))::BIGINT AS minutes,
       sum(coalesce(goals_scored, 0))::BIGINT AS goals_scored,
       sum(coalesce(assists, 0))::BIGINT AS assists,
       sum(coalesce(bonus, 0))::BIGINT AS bonus,
       sum(points)::BIGINT AS total_points,
       sum(coalesce(expected_goals, 0)) AS expected_goals,
       sum(coalesce(expected_assists, 0)) AS expected_assists,
       first(gameweek ORDER BY points DESC, gameweek) AS best_gameweek,
       sum(points) / nullif(now_cost, 0) AS points_per_cost
FROM lines LEFT JOIN players USING (season_id, id)
GROUP BY season_id, id, full_name, position, team_name, now_cost
