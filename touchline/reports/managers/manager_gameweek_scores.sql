SELECT season_id, manager_id, gameweek, sum(earned)::BIGINT AS score,
       coalesce(sum(earned) FILTER (is_captain = 1), 0)::BIGINT AS captain_score,
       coalesce(sum(points) FILTER (multiplier = 0), 0)::BIGINT AS bench_points,
       count(*) FILTER (multiplier > 0 AND (minutes > 0) IS NOT TRUE) AS no_shows
FROM scored_picks JOIN played USING (season_id, gameweek)
GROUP BY ALL
