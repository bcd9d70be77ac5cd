SELECT * EXCLUDE (fetch_id, seq, stats)
FROM stat_entries JOIN chosen_gameweeks USING (season_id, gameweek)
