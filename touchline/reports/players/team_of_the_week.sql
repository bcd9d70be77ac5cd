-- Tries every formation, filling each position with its best players.
WITH ranked AS (
    SELECT season_id, gameweek, id, position, full_name, points,
           row_number() OVER (PARTITION BY season_id, gameweek ORDER BY points DESC, id) AS overall,
           row_number() OVER (PARTITION BY season_id, gameweek, position ORDER BY points DESC, id)
               AS depth
    FROM lines JOIN players USING (season_id, id)
    WHERE position BETWEEN 1 AND 4
),
formations AS (
    SELECT [1, d, m, f] AS places
    FROM range(3, 6) defenders(d), range(2, 6) midfielders(m), range(1, 4) forwards(f)
    WHERE d + m + f = 10
),
best AS (
    SELECT season_id, gameweek, places, sum(points)::BIGINT AS eleven_points
    FROM ranked JOIN formations ON depth <= places[position]
    GROUP BY season_id, gameweek, places
    HAVING count(*) = 11
    QUALIFY row_number() OVER (PARTITION BY season_id, gameweek
                               ORDER BY sum(points) DESC, list(overall ORDER BY overall)) = 1
)
SELECT season_id, gameweek, id, position, full_name, points, eleven_points
FROM ranked JOIN best USING (season_id, gameweek)
WHERE depth <= places[position]
