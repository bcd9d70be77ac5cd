SELECT season_id, gameweek, id, stat_key, stats ->> ('/' || stat_key) AS stat_value
FROM (SELECT *, unnest(json_keys(stats)) AS stat_key FROM lines), stat_names
WHERE NOT list_contains(counts || metrics || ['id', 'gameweek'], stat_key)
