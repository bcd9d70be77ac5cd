WITH firsts AS (
    SELECT * FROM player_versions WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fetch_id, id ORDER BY seq) = 1
),
runs AS (
    SELECT season_id, id, first_name, second_name, team_id, position, island,
           min(fetched_at) AS valid_from, max(ordinal) AS last_ordinal
    FROM (SELECT *, ordinal - row_number() OVER (
              PARTITION BY season_id, id, first_name, second_name, team_id, position
              ORDER BY ordinal) AS island
          FROM firsts)
    GROUP BY ALL
)
SELECT r.season_id, id,
       row_number() OVER (PARTITION BY r.season_id, id ORDER BY last_ordinal)::INTEGER AS version,
       first_name, second_name, team_id, position, valid_from, u.fetched_at AS valid_to
FROM runs r
LEFT JOIN usable u
    ON u.feed = 'bootstrap' AND u.season_id = r.season_id AND u.ordinal = r.last_ordinal + 1
