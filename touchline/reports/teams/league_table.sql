WITH counted AS (
    SELECT season_id, event, seq FROM matches
    WHERE is_current AND team_h + team_a + team_h_score + team_a_score IS NOT NULL
    QUALIFY id IS NULL OR row_number() OVER (PARTITION BY season_id, id ORDER BY event DESC, seq) = 1
),
results AS (FROM sides SEMI JOIN counted USING (season_id, event, seq)),
records AS (
    SELECT season_id, team_id, team_name, count(event) AS played,
           count(*) FILTER (goals_for > goals_against) AS wins,
           count(*) FILTER (goals_for = goals_against) AS draws,
           count(*) FILTER (goals_for < goals_against) AS losses,
           coalesce(sum(goals_for), 0)::BIGINT AS goals_for,
           coalesce(sum(goals_against), 0)::BIGINT AS goals_against,
           3 * wins + draws AS points
    FROM results FULL JOIN teams USING (season_id, team_id)
    GROUP BY season_id, team_id, team_name
)
SELECT *, rank() OVER (PARTITION BY season_id
                       ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC)::INTEGER
          AS place
FROM records
