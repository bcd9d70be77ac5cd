SELECT season_id, manager_id, gameweek, fetch_id, verdict FROM picks_verdicts WHERE is_current
