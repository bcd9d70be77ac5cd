WITH profiles AS (
    SELECT season_id, id, position,
           sum(coalesce(influence, 0)::DECIMAL(30, 8))::DOUBLE * 90 / sum(minutes) AS x,
           sum(coalesce(creativity, 0)::DECIMAL(30, 8))::DOUBLE * 90 / sum(minutes) AS y,
           sum(coalesce(threat, 0)::DECIMAL(30, 8))::DOUBLE * 90 / sum(minutes) AS z
    FROM lines JOIN players USING (season_id, id)
    GROUP BY ALL HAVING sum(minutes) >= 450
),
distances AS (
    SELECT season_id, a.id, b.id AS similar_id,
           sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2 + (a.z - b.z) ^ 2) AS distance
    FROM profiles a JOIN profiles b USING (season_id, position)
    WHERE a.id <> b.id
)
SELECT season_id, id,
       row_number() OVER (PARTITION BY season_id, id ORDER BY distance, similar_id)::INTEGER AS place,
       similar_id, distance
FROM distances
QUALIFY place <= 5
