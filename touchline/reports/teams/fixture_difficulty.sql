WITH records AS (
    SELECT season_id, gameweek, team_id AS team_against_id,
           avg(goals_for) AS scoring, avg(goals_against) AS conceding
    FROM finished_sides JOIN all_gameweeks ON event <= gameweek
    GROUP BY season_id, gameweek, team_id
)
SELECT season_id, gameweek, team_id, count(venue) AS matches_ahead,
       count(*) FILTER (venue = 'home') AS home_ahead, count(scoring) AS rated,
       avg(scoring) AS opponent_scoring, avg(conceding) AS opponent_conceding
FROM played
JOIN teams USING (season_id)
LEFT JOIN sides_ahead USING (season_id, gameweek, team_id)
LEFT JOIN records USING (season_id, gameweek, team_against_id)
GROUP BY ALL
