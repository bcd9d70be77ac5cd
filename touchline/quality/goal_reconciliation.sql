WITH first_listings AS (
    SELECT season_id, event, seq FROM matches WHERE is_current
    QUALIFY id IS NULL OR row_number() OVER (PARTITION BY season_id, event, id ORDER BY seq) = 1
),
by_matches AS (
    SELECT season_id, event AS gameweek, team_id, count(*) AS sides,
           count(team_against_id + goals_for + goals_against) AS finished,
           sum(goals_for) FILTER (team_against_id + goals_against IS NOT NULL) AS scored
    FROM sides SEMI JOIN first_listings USING (season_id, event, seq)
    GROUP BY ALL
),
by_players AS (
    SELECT season_id, gameweek, team_id, sum(goals_scored) AS scored, sum(minutes) AS played_for
    FROM lines LEFT JOIN players USING (season_id, id)
    GROUP BY ALL
),
compared AS (
    SELECT season_id, gameweek, team_id, finished, coalesce(sides, 0) AS matches,
           coalesce(m.scored, 0)::BIGINT AS match_goals,
           coalesce(p.scored, 0)::BIGINT AS player_goals,
           coalesce(played_for, 0)::BIGINT AS minutes
    FROM by_matches m FULL JOIN by_players p USING (season_id, gameweek, team_id)
)
SELECT c.* EXCLUDE (finished),
       CASE
           WHEN team_id IS NULL THEN 'no_team'
           WHEN f.fetch_id IS NULL THEN 'no_fixtures'
           WHEN finished < matches THEN 'unfinished'
           WHEN minutes > 0 AND matches = 0 THEN 'no_match'
           WHEN player_goals <> match_goals THEN 'mismatch'
           ELSE 'ok'
       END AS status
FROM compared c
SEMI JOIN played USING (season_id, gameweek)
LEFT JOIN (FROM current_responses WHERE feed = 'fixtures') f USING (season_id, gameweek)
