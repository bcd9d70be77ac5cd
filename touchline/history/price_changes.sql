WITH prices AS (
    SELECT * FROM player_versions
    QUALIFY row_number() OVER (PARTITION BY fetch_id, id ORDER BY seq) = 1
)
SELECT season_id, id, later.fetch_id, later.fetched_at AS changed_at,
       earlier.now_cost AS cost_before, later.now_cost AS cost_after
FROM prices later JOIN prices earlier USING (season_id, id)
WHERE later.ordinal = earlier.ordinal + 1 AND later.now_cost <> earlier.now_cost
