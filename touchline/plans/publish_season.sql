SELECT season_id, gameweek, count(*) AS row_count, count(DISTINCT id) AS players,
       count(is_captain) AS picked_rows, count(team_to_play_1) AS rows_with_next_match,
       sum(coalesce(total_points, 0))::BIGINT AS total_points,
       sum(coalesce(expected_goals, 0)) AS expected_goals
FROM summary
GROUP BY ALL
