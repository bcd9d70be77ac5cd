WITH totals AS (
    SELECT season_id, league_id, gameweek, manager_id, coalesce(score, 0) AS score,
           sum(coalesce(score, 0))
               OVER (PARTITION BY season_id, league_id, manager_id ORDER BY gameweek)::BIGINT AS total
    FROM members
    JOIN played USING (season_id)
    LEFT JOIN scores USING (season_id, manager_id, gameweek)
)
SELECT *, rank() OVER league AS league_rank, max(total) OVER league - total AS behind
FROM totals
WINDOW league AS (PARTITION BY season_id, league_id, gameweek ORDER BY total DESC)
