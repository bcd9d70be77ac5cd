WITH totals AS (
    SELECT season_id, p.gameweek, manager_id, sum(score)::BIGINT AS total
    FROM played p JOIN scores s USING (season_id)
    WHERE s.gameweek <= p.gameweek
    GROUP BY ALL
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY season_id, gameweek ORDER BY total DESC) AS overall_rank,
           count(*) OVER (PARTITION BY season_id, gameweek) AS managers
    FROM totals
)
SELECT season_id, gameweek, manager_id, total, overall_rank,
       lag(overall_rank) OVER (PARTITION BY season_id, manager_id ORDER BY gameweek) - overall_rank
           AS movement,
       managers
FROM ranked
