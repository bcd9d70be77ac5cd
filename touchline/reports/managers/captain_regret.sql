WITH calls AS (
    SELECT season_id, manager_id, gameweek,
           max(points) FILTER (is_captain = 1) AS captain, max(points) AS best
    FROM scored_picks JOIN played USING (season_id, gameweek)
    GROUP BY ALL HAVING sum(is_captain) = 1
)
SELECT season_id, manager_id, count(*) AS gameweeks, sum(captain)::BIGINT AS captain_points,
       sum(best)::BIGINT AS best_points, sum(best - captain)::BIGINT AS regret,
       count(*) FILTER (best = captain) AS best_calls,
       first(gameweek ORDER BY best - captain DESC, gameweek) AS worst_gameweek
FROM calls
GROUP BY ALL
