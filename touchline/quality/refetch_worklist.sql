WITH progress AS (
    SELECT season_id, coalesce(max(gameweek), 0) AS last_played
    FROM seasons LEFT JOIN played USING (season_id) GROUP BY ALL
),
called_off AS (
    SELECT season_id, gameweek FROM responses WHERE feed = 'live'
    QUALIFY row_number() OVER (PARTITION BY season_id, gameweek ORDER BY sequence DESC) = 1
        AND fault = 'unplayed'
),
active AS (
    SELECT season_id, manager_id, min(gameweek) AS since, max(gameweek) AS until
    FROM picks_responses JOIN seasons USING (season_id) GROUP BY ALL
),
needed(feed, season_id, gameweek, manager_id) AS (
    SELECT 'bootstrap', season_id, NULL::INTEGER, NULL::BIGINT FROM seasons
    UNION ALL
    SELECT 'live', season_id, gameweek, NULL
    FROM progress JOIN all_gameweeks ON gameweek <= last_played
    ANTI JOIN called_off USING (season_id, gameweek)
    UNION ALL
    SELECT 'fixtures', season_id, gameweek, NULL
    FROM progress JOIN all_gameweeks ON gameweek <= last_played + 5
    UNION ALL
    SELECT 'picks', season_id, gameweek, manager_id
    FROM active JOIN played USING (season_id) WHERE gameweek BETWEEN since AND until
)
SELECT n.*, count(r.fetch_id) AS attempts, max(r.fetched_at) AS last_attempt
FROM needed n
LEFT JOIN responses r ON r.feed = n.feed AND r.season_id = n.season_id
    AND r.gameweek IS NOT DISTINCT FROM n.gameweek AND r.manager_id IS NOT DISTINCT FROM n.manager_id
GROUP BY ALL
HAVING count(r.fetch_id) = count(r.fault)
