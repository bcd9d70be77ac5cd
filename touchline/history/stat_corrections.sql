WITH firsts AS (
    SELECT season_id, gameweek, ordinal, id, total_points,
           [minutes, goals_scored, assists, goals_conceded, bonus, total_points, influence,
            creativity, threat, ict_index, expected_goals, expected_assists,
            expected_goal_involvements, expected_goals_conceded] AS numbers
    FROM stat_versions WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fetch_id, id ORDER BY seq) = 1
),
compared AS (
    SELECT season_id, gameweek, ordinal, id,
           CASE WHEN b.numbers IS NULL THEN 'added' WHEN a.numbers IS NULL THEN 'removed'
                ELSE 'changed' END AS kind,
           list_sort(list_filter(counts || metrics,
               lambda name, i: a.numbers[i] IS DISTINCT FROM b.numbers[i])) AS differing,
           b.total_points AS points_before, a.total_points AS points_after
    FROM firsts a
    FULL JOIN (SELECT * REPLACE (ordinal + 1 AS ordinal) FROM firsts) b
        USING (season_id, gameweek, ordinal, id), stat_names
)
SELECT season_id, gameweek, fetch_id, id, kind,
       CASE WHEN kind = 'changed' THEN array_to_string(differing, ',') END AS changed_keys,
       points_before, points_after
FROM compared JOIN usable USING (season_id, gameweek, ordinal)
WHERE feed = 'live' AND ordinal > 1 AND (kind <> 'changed' OR len(differing) > 0)
