WITH findings(season_id, finding, id, n) AS (
    SELECT season_id, 'repeated_player', id, count(*) - 1 FROM player_entries GROUP BY season_id, id
    UNION ALL
    SELECT season_id, 'repeated_team', team_id, count(*) - 1 FROM team_entries
    GROUP BY season_id, team_id
    UNION ALL
    SELECT season_id, 'repeated_stats', id, count(*) - 1 FROM stat_entries
    GROUP BY season_id, gameweek, id
    UNION ALL
    SELECT season_id, 'repeated_pick', id, count(*) - 1 FROM picks
    GROUP BY season_id, manager_id, gameweek, id
    UNION ALL
    SELECT season_id, 'unknown_in_stats', id, 1 FROM lines ANTI JOIN players USING (season_id, id)
    UNION ALL
    SELECT season_id, 'unknown_in_picks', id, 1 FROM picks ANTI JOIN players USING (season_id, id)
    UNION ALL
    SELECT season_id, 'unknown_team', team_id, 1
    FROM players ANTI JOIN teams USING (season_id, team_id)
    UNION ALL
    SELECT season_id, 'unknown_in_fixtures', team_id, 1
    FROM sides ANTI JOIN teams USING (season_id, team_id)
)
SELECT season_id, finding, id, sum(n)::BIGINT AS occurrences
FROM findings
WHERE id IS NOT NULL AND n > 0
GROUP BY ALL
