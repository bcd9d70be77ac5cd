WITH listed AS (
    SELECT t.season_id, g.gameweek, t.team_id, count(s.seq) = count(o.team_name) AS complete,
           string_agg(o.team_name, ', ' ORDER BY s.seq) FILTER (s.event = g.gameweek + 1) AS slot_1,
           string_agg(o.team_name, ', ' ORDER BY s.seq) FILTER (s.event = g.gameweek + 2) AS slot_2,
           string_agg(o.team_name, ', ' ORDER BY s.seq) FILTER (s.event = g.gameweek + 3) AS slot_3,
           string_agg(o.team_name, ', ' ORDER BY s.seq) FILTER (s.event = g.gameweek + 4) AS slot_4,
           string_agg(o.team_name, ', ' ORDER BY s.seq) FILTER (s.event = g.gameweek + 5) AS slot_5
    FROM teams t
    JOIN all_gameweeks g ON true
    LEFT JOIN sides s ON s.season_id = t.season_id AND s.team_id = t.team_id
        AND s.event BETWEEN g.gameweek + 1 AND g.gameweek + 5
    LEFT JOIN teams o ON o.season_id = s.season_id AND o.team_id = s.team_against_id
    GROUP BY ALL
)
SELECT season_id, gameweek, team_id,
       CASE WHEN complete THEN slot_1 END AS team_to_play_1,
       CASE WHEN complete THEN slot_2 END AS team_to_play_2,
       CASE WHEN complete THEN slot_3 END AS team_to_play_3,
       CASE WHEN complete THEN slot_4 END AS team_to_play_4,
       CASE WHEN complete THEN slot_5 END AS team_to_play_5,
       complete
FROM listed
