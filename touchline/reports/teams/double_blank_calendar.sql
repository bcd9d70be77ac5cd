WITH side_counts AS (SELECT season_id, team_id, event AS gameweek, count(*) AS n FROM sides GROUP BY ALL),
answered AS (SELECT season_id, gameweek, 0 AS zero FROM current_responses WHERE feed = 'fixtures'),
calendar AS (
    SELECT season_id, team_id, gameweek, team_name, coalesce(n, zero) AS matches,
           CASE WHEN matches IS NULL THEN 'unknown' WHEN matches = 0 THEN 'blank'
                WHEN matches = 1 THEN 'single' ELSE 'double' END AS kind
    FROM (FROM teams, all_gameweeks)
    LEFT JOIN side_counts USING (season_id, team_id, gameweek)
    LEFT JOIN answered USING (season_id, gameweek)
)
SELECT *, min(gameweek) FILTER (kind = 'double') OVER later AS next_double,
       min(gameweek) FILTER (kind = 'blank') OVER later AS next_blank
FROM calendar
WINDOW later AS (PARTITION BY season_id, team_id ORDER BY gameweek
                 ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
