SELECT season_id, gameweek, position,
       row_number() OVER (PARTITION BY season_id, gameweek, position
                          ORDER BY points DESC, ict_index DESC NULLS LAST, id)::INTEGER AS place,
       id, full_name, team_name, points, ict_index
FROM lines JOIN players USING (season_id, id)
WHERE minutes > 0 AND position IS NOT NULL
QUALIFY place <= 5
