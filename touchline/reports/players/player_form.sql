SELECT l.season_id, l.id, l.gameweek, l.points,
       count(*) FILTER (l.gameweek - e.gameweek <= 4) AS window_lines,
       sum(e.points) FILTER (l.gameweek - e.gameweek <= 4)::BIGINT AS form_points,
       sum(coalesce(e.minutes, 0)) FILTER (l.gameweek - e.gameweek <= 4)::BIGINT AS form_minutes,
       avg(e.ict_index) FILTER (l.gameweek - e.gameweek <= 4) AS form_ict,
       sum(CASE WHEN l.gameweek - e.gameweek <= 4 THEN e.points
                WHEN l.gameweek - e.gameweek <= 9 THEN -e.points END)::BIGINT AS trend,
       sum(e.points)::BIGINT AS season_points
FROM lines l JOIN lines e ON e.season_id = l.season_id AND e.id = l.id AND e.gameweek <= l.gameweek
GROUP BY ALL
