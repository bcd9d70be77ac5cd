WITH numbered AS (
    SELECT season_id, manager_id, gameweek, id,
           count(*) FILTER (direction IS DISTINCT FROM 'kept')
               OVER (PARTITION BY season_id, manager_id, id ORDER BY gameweek) AS spell
    FROM holdings LEFT JOIN moves USING (season_id, manager_id, gameweek, id)
),
last_squads AS (SELECT season_id, manager_id, max(gameweek) AS last_squad FROM squads GROUP BY ALL)
SELECT season_id, manager_id, id, min(gameweek) AS first_gameweek, max(gameweek) AS last_gameweek,
       count(DISTINCT gameweek) AS squads, sum(earned)::BIGINT AS earned,
       bool_or(gameweek = last_squad) AS still_held
FROM numbered
JOIN scored_picks USING (season_id, manager_id, gameweek, id)
JOIN last_squads USING (season_id, manager_id)
GROUP BY season_id, manager_id, id, spell
