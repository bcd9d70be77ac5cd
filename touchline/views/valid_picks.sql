SELECT season_id, manager_id, gameweek, fetch_id, len(entries)::INTEGER AS picks FROM squads
