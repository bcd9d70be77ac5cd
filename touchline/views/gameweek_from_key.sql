SELECT request_id, season_id, gameweek_key, gameweek
FROM backfill_requests LEFT JOIN all_gameweeks ON gameweek_key = gameweek::VARCHAR
