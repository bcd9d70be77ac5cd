SELECT m.season_id, m.manager_id, m.gameweek,
       count(DISTINCT m.id) FILTER (direction = 'in') AS players_in,
       count(DISTINCT m.id) FILTER (direction = 'out') AS players_out,
       coalesce(sum(points) FILTER (direction = 'in'), 0)::BIGINT AS points_in,
       coalesce(sum(points) FILTER (direction = 'out'), 0)::BIGINT AS points_out,
       points_in - points_out AS gain,
       (SELECT count(*) FROM played p
        WHERE p.season_id = m.season_id AND p.gameweek BETWEEN m.gameweek AND m.gameweek + 4)
           AS gameweeks_judged
FROM moves m
LEFT JOIN lines l ON l.season_id = m.season_id AND l.id = m.id
    AND l.gameweek BETWEEN m.gameweek AND m.gameweek + 4
WHERE direction <> 'kept'
GROUP BY m.season_id, m.manager_id, m.gameweek
