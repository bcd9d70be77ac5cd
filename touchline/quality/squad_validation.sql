WITH counted AS (
    SELECT season_id, manager_id, gameweek, count(*) AS picks, count(DISTINCT id) AS players,
           sum(is_captain)::BIGINT AS captains, sum(is_vice_captain)::BIGINT AS vice_captains
    FROM picks GROUP BY ALL
)
SELECT season_id, manager_id, gameweek, coalesce(verdict, 'not_json') AS verdict, fetch_id,
       picks, players, captains, vice_captains
FROM (SELECT DISTINCT season_id, manager_id, gameweek FROM picks_responses)
LEFT JOIN (SELECT * FROM picks_verdicts WHERE is_current) USING (season_id, manager_id, gameweek)
LEFT JOIN counted USING (season_id, manager_id, gameweek)
