SELECT season_id, event, team_id,
       CASE WHEN bool_and(team_to_play IS NOT NULL)
            THEN string_agg(team_to_play, ', ' ORDER BY seq) END AS team_to_play
FROM named_sides
GROUP BY season_id, event, team_id
