SELECT season_id, gameweek, id, squads, count(DISTINCT manager_id) AS owners,
       count(DISTINCT manager_id) FILTER (multiplier > 0) AS starters,
       count(DISTINCT manager_id) FILTER (is_captain = 1) AS captains,
       owners / squads AS ownership, sum(coalesce(multiplier, 0)) / squads AS effective_ownership
FROM picks JOIN squad_counts USING (season_id, gameweek)
WHERE id IS NOT NULL
GROUP BY season_id, gameweek, id, squads
