SELECT season_id, gameweek, fetch_id,
       CASE WHEN json_type(doc, '$.elements') = 'ARRAY'
            THEN json_array_length(doc, '$.elements')::INTEGER END AS entries,
       fault
FROM responses
WHERE feed = 'live'
