WITH sent AS (
    SELECT season_id, gameweek, stat_key, coalesce(stats ->> ('/' || stat_key), '') AS text
    FROM (SELECT *, unnest(json_keys(stats)) AS stat_key FROM lines)
),
season_lines AS (SELECT season_id, count(*) AS n FROM lines GROUP BY ALL)
SELECT season_id, stat_key, min(gameweek) AS first_gameweek, max(gameweek) AS last_gameweek,
       count(DISTINCT gameweek) AS gameweeks, count(*) FILTER (text <> '') AS lines_filled,
       count(*) FILTER (text = '') AS lines_blank, max(n) - count(*) AS lines_absent
FROM sent JOIN season_lines USING (season_id)
GROUP BY ALL
