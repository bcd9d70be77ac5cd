WITH standing AS (
    SELECT season_id, league_id, manager_id, total,
           coalesce(list(id ORDER BY id) FILTER (id IS NOT NULL), []) AS held
    FROM members
    JOIN (SELECT season_id, manager_id, sum(score)::BIGINT AS total, max(gameweek) AS gameweek
          FROM scores GROUP BY ALL) USING (season_id, manager_id)
    LEFT JOIN holdings USING (season_id, manager_id, gameweek)
    GROUP BY ALL
),
leaders AS (
    SELECT * FROM standing
    QUALIFY row_number() OVER (PARTITION BY season_id, league_id ORDER BY total DESC, manager_id) = 1
)
SELECT season_id, league_id, m.manager_id, l.manager_id AS leader_id, l.total - m.total AS behind,
       len(list_intersect(m.held, l.held)) AS shared,
       coalesce(array_to_string(list_filter(l.held, lambda id: NOT list_contains(m.held, id)), ','), '')
           AS leader_only,
       coalesce(array_to_string(list_filter(m.held, lambda id: NOT list_contains(l.held, id)), ','), '')
           AS member_only
FROM standing m JOIN leaders l USING (season_id, league_id)
WHERE m.manager_id <> l.manager_id
