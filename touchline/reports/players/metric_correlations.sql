WITH paired AS (
    SELECT p.position, n.total_points AS next_points, unnest(metrics) AS metric,
           unnest([l.influence, l.creativity, l.threat, l.ict_index, l.expected_goals,
                   l.expected_assists, l.expected_goal_involvements, l.expected_goals_conceded]) AS x
    FROM lines l
    JOIN players p USING (season_id, id)
    JOIN lines n ON n.season_id = l.season_id AND n.id = l.id AND n.gameweek = l.gameweek + 1,
    stat_names
    WHERE l.minutes > 0 AND p.position IS NOT NULL
)
SELECT position, metric, count(x + next_points) AS pairs,
       CASE WHEN count(DISTINCT x) FILTER (next_points IS NOT NULL) > 1
             AND count(DISTINCT next_points) FILTER (x IS NOT NULL) > 1
            THEN corr(x, next_points) END AS correlation
FROM paired
GROUP BY position, metric
