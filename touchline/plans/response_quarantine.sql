SELECT r.feed, r.fetch_id, r.season_id, r.gameweek, r.manager_id, r.fault AS reason,
       EXISTS (SELECT 1 FROM usable u
               WHERE u.feed = r.feed AND u.season_id = r.season_id
                 AND u.gameweek IS NOT DISTINCT FROM r.gameweek
                 AND u.manager_id IS NOT DISTINCT FROM r.manager_id
                 AND u.sequence > r.sequence) AS recovered
FROM responses r
WHERE r.fault <> 'unplayed'
