SELECT d.feed, d.season_id, count(*) AS rows_in, count(*) - count(DISTINCT fetch_id) AS repeats,
       count(DISTINCT fetch_id) FILTER (is_current IS NULL) AS unusable,
       count(DISTINCT fetch_id) FILTER (NOT is_current) AS superseded,
       count(DISTINCT fetch_id) FILTER (is_current) AS kept
FROM deliveries d LEFT JOIN usable USING (feed, fetch_id)
GROUP BY ALL
