SELECT m.season_id, m.gameweek, m.manager_id, m.score,
       sum(m.score) OVER (PARTITION BY m.season_id ORDER BY m.gameweek)::BIGINT AS running_score,
       count(f.score) AS field_size, avg(f.score) AS field_mean, max(f.score) AS field_best,
       count(*) FILTER (f.score > m.score) AS beaten_by
FROM seasons s
JOIN scores m ON m.season_id = s.season_id AND m.manager_id = s.my_manager_id
LEFT JOIN scores f
    ON f.season_id = m.season_id AND f.gameweek = m.gameweek AND f.manager_id <> m.manager_id
GROUP BY m.season_id, m.gameweek, m.manager_id, m.score
