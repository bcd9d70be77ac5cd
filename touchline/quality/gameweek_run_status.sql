WITH last_live AS (
    SELECT season_id, gameweek, fault FROM responses WHERE feed = 'live'
    QUALIFY row_number() OVER (PARTITION BY season_id, gameweek ORDER BY sequence DESC) = 1
),
line_counts AS (SELECT season_id, gameweek, count(*) AS n FROM lines GROUP BY ALL),
mine AS (SELECT DISTINCT season_id, gameweek, true AS found FROM my_picks)
SELECT season_id, gameweek,
       coalesce(status, CASE WHEN fault <> 'unplayed' THEN 'live_failed' ELSE 'unplayed' END) AS status,
       coalesce(n, 0) AS stat_lines, coalesce(found, false) AS has_squad
FROM (SELECT season_id, gameweek FROM seasons, all_gameweeks)
LEFT JOIN statuses USING (season_id, gameweek)
LEFT JOIN last_live USING (season_id, gameweek)
LEFT JOIN line_counts USING (season_id, gameweek)
LEFT JOIN mine USING (season_id, gameweek)
