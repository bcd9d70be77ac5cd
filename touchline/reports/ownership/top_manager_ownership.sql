WITH standings AS (
    SELECT q.season_id, q.manager_id, q.gameweek, coalesce(sum(score), 0) AS standing
    FROM squads q
    LEFT JOIN scores s
        ON s.season_id = q.season_id AND s.manager_id = q.manager_id AND s.gameweek < q.gameweek
    GROUP BY ALL
),
tiers AS (
    SELECT *, rank() OVER (PARTITION BY season_id, gameweek ORDER BY standing DESC) - 1
              < count(*) OVER (PARTITION BY season_id, gameweek) / 10 AS is_top
    FROM standings
),
sizes AS (
    SELECT season_id, gameweek,
           count(*) FILTER (is_top) AS top_squads, count(*) FILTER (NOT is_top) AS rest_squads
    FROM tiers GROUP BY ALL
)
SELECT season_id, gameweek, id, top_squads, rest_squads,
       count(*) FILTER (is_top) AS top_owners, count(*) FILTER (NOT is_top) AS rest_owners,
       top_owners / top_squads AS top_share, rest_owners / nullif(rest_squads, 0) AS rest_share
FROM holdings
JOIN tiers USING (season_id, manager_id, gameweek)
JOIN sizes USING (season_id, gameweek)
GROUP BY season_id, gameweek, id, top_squads, rest_squads
HAVING top_owners > 0
