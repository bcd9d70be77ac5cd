WITH owned AS (SELECT season_id, gameweek, id, count(*) AS n FROM holdings GROUP BY ALL)
SELECT season_id, gameweek,
       row_number() OVER (PARTITION BY season_id, gameweek
                          ORDER BY form DESC, coalesce(n, 0), id)::INTEGER AS place,
       id, full_name, position, form, coalesce(n, 0) AS owners, squads
FROM forms
JOIN players USING (season_id, id)
JOIN squad_counts USING (season_id, gameweek)
LEFT JOIN owned USING (season_id, gameweek, id)
WHERE form > 0 AND coalesce(n, 0) < squads / 10
QUALIFY place <= 10
