WITH first_listed AS (
    SELECT season_id, id, team_h, team_a, event AS first_event FROM matches WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY season_id, id ORDER BY sequence, seq) = 1
),
now_listed AS (
    SELECT season_id, id, event AS event_now FROM matches WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY season_id, id ORDER BY sequence DESC) = 1
),
seen AS (SELECT season_id, id, count(DISTINCT event) AS events_seen FROM matches GROUP BY ALL)
SELECT season_id, id AS match_id, team_h, team_a, first_event, event_now,
       event_now - first_event AS gameweeks_moved, events_seen
FROM first_listed LEFT JOIN now_listed USING (season_id, id) JOIN seen USING (season_id, id)
WHERE event_now IS DISTINCT FROM first_event
