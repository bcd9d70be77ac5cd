WITH choices AS (
    SELECT season_id, manager_id, gameweek,
           (list(DISTINCT id ORDER BY id) FILTER (id IS NOT NULL),
            list(DISTINCT id ORDER BY id) FILTER (id IS NOT NULL AND is_captain = 1)) AS choice
    FROM picks GROUP BY ALL
),
marked AS (
    SELECT *, min(gameweek) OVER so_far AS cohort,
           choice IS DISTINCT FROM lag(choice) OVER so_far AS changed
    FROM choices
    WINDOW so_far AS (PARTITION BY season_id, manager_id ORDER BY gameweek)
),
grid AS (
    SELECT season_id, cohort, gameweek, cohort_size
    FROM (SELECT season_id, cohort, count(DISTINCT manager_id) AS cohort_size FROM marked GROUP BY ALL)
    JOIN (SELECT season_id, max(gameweek) AS last_squad FROM squads GROUP BY ALL) USING (season_id)
    JOIN all_gameweeks ON gameweek BETWEEN cohort AND last_squad
)
SELECT season_id, cohort, gameweek, cohort_size, count(manager_id) AS with_squad,
       count(*) FILTER (changed) AS active, active / cohort_size AS active_share
FROM grid LEFT JOIN marked USING (season_id, cohort, gameweek)
GROUP BY season_id, cohort, gameweek, cohort_size
