WITH singles AS (SELECT season_id, id, count(*) AS squads FROM holdings GROUP BY ALL),
pairs AS (
    SELECT season_id, a.id AS id_a, b.id AS id_b,
           count(*) AS together, count(DISTINCT manager_id) AS managers
    FROM holdings a JOIN holdings b USING (season_id, manager_id, gameweek)
    WHERE a.id < b.id
    GROUP BY ALL HAVING count(*) >= 20
)
SELECT p.*, a.squads AS squads_a, b.squads AS squads_b, together * n / (a.squads * b.squads) AS lift
FROM pairs p
JOIN (SELECT season_id, count(*) AS n FROM squads GROUP BY ALL) USING (season_id)
JOIN singles a ON a.season_id = p.season_id AND a.id = p.id_a
JOIN singles b ON b.season_id = p.season_id AND b.id = p.id_b
