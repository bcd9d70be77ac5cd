WITH latest AS (
    SELECT * FROM holdings
    JOIN (SELECT season_id, manager_id, max(gameweek) AS gameweek FROM scores GROUP BY ALL)
        USING (season_id, manager_id, gameweek)
),
market AS (
    SELECT season_id, gameweek, id, position, now_cost, coalesce(form, 0) AS form,
           count(venue) AS matches_ahead
    FROM players
    JOIN played USING (season_id)
    LEFT JOIN forms USING (season_id, gameweek, id)
    LEFT JOIN sides_ahead USING (season_id, gameweek, team_id)
    GROUP BY ALL
)
SELECT h.season_id, h.manager_id, h.gameweek, h.id AS out_id,
       row_number() OVER (PARTITION BY h.season_id, h.manager_id, h.id
                          ORDER BY c.form DESC, c.matches_ahead DESC, c.id)::INTEGER AS place,
       c.id AS in_id, o.form AS out_form, c.form AS in_form, c.matches_ahead,
       o.now_cost - c.now_cost AS cost_saved
FROM latest h
JOIN market o USING (season_id, gameweek, id)
JOIN market c ON c.season_id = h.season_id AND c.gameweek = h.gameweek AND c.position = o.position
    AND c.now_cost <= o.now_cost AND c.form > o.form
ANTI JOIN latest own ON own.season_id = h.season_id AND own.manager_id = h.manager_id AND own.id = c.id
QUALIFY place <= 3
