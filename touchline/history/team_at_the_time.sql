WITH recorded AS (
    SELECT season_id, gameweek, min(fetched_at) AS recorded_at
    FROM usable WHERE feed = 'live' GROUP BY ALL
),
snapshots AS (
    SELECT r.season_id, r.gameweek, max(u.ordinal) AS ordinal
    FROM recorded r JOIN usable u USING (season_id)
    WHERE u.feed = 'bootstrap' AND u.fetched_at <= r.recorded_at
    GROUP BY ALL
),
teams_then AS (
    SELECT season_id, gameweek, id, team_id AS team_then
    FROM snapshots JOIN player_versions USING (season_id, ordinal)
    QUALIFY row_number() OVER (PARTITION BY season_id, gameweek, id ORDER BY seq) = 1
)
SELECT season_id, gameweek, id, team_then, team_id AS team_now,
       coalesce(team_then <> team_id, false) AS moved, total_points
FROM lines
LEFT JOIN teams_then USING (season_id, gameweek, id)
LEFT JOIN players USING (season_id, id)
