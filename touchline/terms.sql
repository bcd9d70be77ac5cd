-- The tables that the plain-SQL statements share. DuckDB evaluates only those a statement uses.
WITH
stat_names AS (
    SELECT ['minutes', 'goals_scored', 'assists', 'goals_conceded', 'bonus', 'total_points'] AS counts,
           ['influence', 'creativity', 'threat', 'ict_index', 'expected_goals', 'expected_assists',
            'expected_goal_involvements', 'expected_goals_conceded'] AS metrics
),
all_gameweeks AS (SELECT range::INTEGER AS gameweek FROM range(1, 39)),

-- Responses of all feeds, once each, with the reason why they are not usable.
deliveries AS (
    SELECT 'bootstrap' AS feed, * FROM bootstrap_responses
    UNION ALL BY NAME SELECT 'live' AS feed, * FROM live_responses
    UNION ALL BY NAME SELECT 'fixtures' AS feed, * RENAME (event AS gameweek) FROM fixture_responses
    UNION ALL BY NAME SELECT 'picks' AS feed, * FROM picks_responses
),
parsed AS (
    SELECT *, (fetched_at, fetch_id) AS sequence, CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM (SELECT DISTINCT * FROM deliveries)
),
responses AS (
    SELECT parsed.*,
           CASE
               WHEN doc IS NULL THEN 'not_json'
               WHEN feed = 'picks' THEN NULL
               WHEN feed = 'fixtures' THEN CASE WHEN json_type(doc) <> 'ARRAY' THEN 'wrong_shape' END
               WHEN json_type(doc, '$.elements') IS DISTINCT FROM 'ARRAY' THEN 'wrong_shape'
               WHEN feed = 'bootstrap' THEN
                   CASE WHEN json_type(doc, '$.teams') IS DISTINCT FROM 'ARRAY' THEN 'wrong_shape' END
               WHEN json_array_length(doc, '$.elements') = 0 THEN 'unplayed'
               WHEN len(list_filter(
                   flatten(list_transform(
                       json_extract(doc, '$.elements[*].stats'),
                       lambda stats: list_transform(metrics, lambda metric: stats ->> metric))),
                   lambda sent: NOT regexp_full_match(sent, '([+-]?(\d+\.?\d*|\.\d+))?'))) > 0
                   THEN 'bad_metric'
           END AS fault
    FROM parsed, stat_names
),
usable AS (
    SELECT *,
           row_number() OVER request AS ordinal,
           lead(fetch_id) OVER request IS NULL AS is_current
    FROM responses
    WHERE fault IS NULL
    WINDOW request AS (PARTITION BY feed, season_id, gameweek, manager_id ORDER BY sequence)
),
current_responses AS (SELECT * FROM usable WHERE is_current),
played AS (SELECT season_id, gameweek, fetch_id FROM current_responses WHERE feed = 'live'),

-- Players and teams.
player_versions AS (
    SELECT season_id, fetch_id, fetched_at, ordinal, is_current, seq,
           (entry ->> 'id')::BIGINT AS id,
           entry ->> 'first_name' AS first_name,
           entry ->> 'second_name' AS second_name,
           first_name || ' ' || second_name AS full_name,
           (entry ->> 'team')::BIGINT AS team_id,
           (entry ->> 'element_type')::INTEGER AS position,
           (entry ->> 'now_cost')::INTEGER AS now_cost
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) - 1 AS seq
          FROM (SELECT *, json_extract(doc, '$.elements[*]') AS entries
                FROM usable WHERE feed = 'bootstrap'))
),
team_versions AS (
    SELECT season_id, fetch_id, is_current, seq,
           (entry ->> 'id')::BIGINT AS team_id, entry ->> 'name' AS team_name
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) - 1 AS seq
          FROM (SELECT *, json_extract(doc, '$.teams[*]') AS entries
                FROM usable WHERE feed = 'bootstrap'))
),
player_entries AS (SELECT * FROM player_versions WHERE is_current),
team_entries AS (SELECT * FROM team_versions WHERE is_current),
teams AS (
    SELECT season_id, team_id, team_name FROM team_entries WHERE team_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY season_id, team_id ORDER BY seq) = 1
),
players AS (
    SELECT season_id, id, full_name, team_id, position, now_cost, team_name
    FROM player_entries LEFT JOIN teams USING (season_id, team_id)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY season_id, id ORDER BY seq) = 1
),
player_snapshot AS (
    SELECT season_id, id, first_name, second_name, full_name, team_id, position, team_name
    FROM player_entries LEFT JOIN team_entries USING (season_id, team_id)
),

-- Players' numbers.
stat_versions AS (
    SELECT season_id, gameweek, (entry ->> 'id')::BIGINT AS id,
           (stats ->> 'minutes')::BIGINT AS minutes,
           (stats ->> 'goals_scored')::BIGINT AS goals_scored,
           (stats ->> 'assists')::BIGINT AS assists,
           (stats ->> 'goals_conceded')::BIGINT AS goals_conceded,
           (stats ->> 'bonus')::BIGINT AS bonus,
           (stats ->> 'total_points')::BIGINT AS total_points,
           nullif(stats ->> 'influence', '')::DOUBLE AS influence,
           nullif(stats ->> 'creativity', '')::DOUBLE AS creativity,
           nullif(stats ->> 'threat', '')::DOUBLE AS threat,
           nullif(stats ->> 'ict_index', '')::DOUBLE AS ict_index,
           nullif(stats ->> 'expected_goals', '')::DOUBLE AS expected_goals,
           nullif(stats ->> 'expected_assists', '')::DOUBLE AS expected_assists,
           nullif(stats ->> 'expected_goal_involvements', '')::DOUBLE AS expected_goal_involvements,
           nullif(stats ->> 'expected_goals_conceded', '')::DOUBLE AS expected_goals_conceded,
           fetch_id, ordinal, is_current, seq, stats
    FROM (SELECT *, unnest(entries) AS entry, unnest(entries) -> 'stats' AS stats,
                 generate_subscripts(entries, 1) - 1 AS seq
          FROM (SELECT *, json_extract(doc, '$.elements[*]') AS entries
                FROM usable WHERE feed = 'live'))
),
stat_entries AS (SELECT * EXCLUDE (ordinal, is_current) FROM stat_versions WHERE is_current),
lines AS (
    SELECT * EXCLUDE (seq), coalesce(total_points, 0) AS points
    FROM stat_entries WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY season_id, gameweek, id ORDER BY seq) = 1
),
forms AS (
    SELECT g.season_id, g.gameweek, l.id, sum(l.points)::BIGINT AS form
    FROM played g
    JOIN lines l ON l.season_id = g.season_id AND l.gameweek BETWEEN g.gameweek - 4 AND g.gameweek
    GROUP BY ALL
),

-- Matches.
matches AS (
    SELECT season_id, gameweek AS event, sequence, is_current, seq::INTEGER AS seq,
           (entry ->> 'id')::BIGINT AS id,
           (entry ->> 'team_h')::BIGINT AS team_h,
           (entry ->> 'team_a')::BIGINT AS team_a,
           (entry ->> 'team_h_score')::INTEGER AS team_h_score,
           (entry ->> 'team_a_score')::INTEGER AS team_a_score
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) - 1 AS seq
          FROM (SELECT *, json_extract(doc, '$[*]') AS entries FROM usable WHERE feed = 'fixtures'))
),
sides AS (
    SELECT season_id, event, seq, 'home' AS venue, team_h AS team_id, team_a AS team_against_id,
           team_h_score AS goals_for, team_a_score AS goals_against
    FROM matches WHERE is_current AND team_h IS NOT NULL
    UNION ALL
    SELECT season_id, event, seq, 'away', team_a, team_h, team_a_score, team_h_score
    FROM matches WHERE is_current AND team_a IS NOT NULL
),
finished_sides AS (
    SELECT * FROM sides
    WHERE team_against_id IS NOT NULL AND goals_for IS NOT NULL AND goals_against IS NOT NULL
),
named_sides AS (
    SELECT s.* EXCLUDE (goals_for, goals_against),
           CASE WHEN bool_and(t.team_name IS NOT NULL)
                THEN string_agg(t.team_name, ', ' ORDER BY t.seq) END AS team_to_play
    FROM sides s
    LEFT JOIN team_entries t ON t.season_id = s.season_id AND t.team_id = s.team_against_id
    GROUP BY ALL
),
sides_ahead AS (
    SELECT *, event - gameweek AS gw_to_play
    FROM named_sides JOIN all_gameweeks ON event BETWEEN gameweek + 1 AND gameweek + 5
),
ticker AS (
    SELECT season_id, gameweek, team_id,
           max(opponents) FILTER (gw_to_play = 1) AS team_to_play_1,
           max(opponents) FILTER (gw_to_play = 2) AS team_to_play_2,
           max(opponents) FILTER (gw_to_play = 3) AS team_to_play_3,
           max(opponents) FILTER (gw_to_play = 4) AS team_to_play_4,
           max(opponents) FILTER (gw_to_play = 5) AS team_to_play_5,
           bool_and(opponents IS NOT NULL) AS complete
    FROM (SELECT season_id, gameweek, team_id, gw_to_play,
                 CASE WHEN bool_and(team_to_play IS NOT NULL)
                      THEN string_agg(team_to_play, ', ' ORDER BY seq) END AS opponents
          FROM sides_ahead GROUP BY ALL)
    GROUP BY ALL
),

-- Squads.
picks_verdicts AS (
    SELECT season_id, manager_id, gameweek, fetch_id, landed_at, sequence, is_current,
           json_extract(doc, '$.picks[*]') AS entries,
           CASE
               WHEN json_type(doc, '$.picks') IS DISTINCT FROM 'ARRAY' THEN 'no_picks'
               WHEN len(entries) = 0 THEN 'empty'
               WHEN len(entries) = len(list_filter(entries, lambda pick:
                   list_has_all(json_keys(pick), ['element', 'position', 'multiplier'])
                   AND (pick ->> 'is_captain') IS NOT NULL
                   AND (pick ->> 'is_vice_captain') IS NOT NULL)) THEN 'ok'
               ELSE 'bad_pick'
           END AS verdict
    FROM usable WHERE feed = 'picks'
),
squads AS (SELECT * FROM picks_verdicts WHERE is_current AND verdict = 'ok'),
picks AS (
    SELECT season_id, manager_id, gameweek, seq::INTEGER AS seq,
           (pick ->> 'element')::BIGINT AS id,
           (pick ->> 'position')::INTEGER AS my_team_position,
           (pick ->> 'multiplier')::INTEGER AS multiplier,
           (pick ->> 'is_captain')::BOOLEAN::INTEGER AS is_captain,
           (pick ->> 'is_vice_captain')::BOOLEAN::INTEGER AS is_vice_captain
    FROM (SELECT *, unnest(entries) AS pick, generate_subscripts(entries, 1) - 1 AS seq FROM squads)
),
my_picks AS (
    SELECT picks.* FROM picks JOIN seasons USING (season_id) WHERE manager_id = my_manager_id
),
holdings AS (SELECT DISTINCT season_id, manager_id, gameweek, id FROM picks WHERE id IS NOT NULL),
squad_counts AS (SELECT season_id, gameweek, count(*) AS squads FROM squads GROUP BY ALL),
squad_steps AS (
    SELECT season_id, manager_id, gameweek,
           lag(gameweek) OVER (PARTITION BY season_id, manager_id ORDER BY gameweek) AS previous_gameweek
    FROM squads
),
moves AS (
    SELECT s.season_id, s.manager_id, s.gameweek, h.id,
           CASE WHEN count(*) = 2 THEN 'kept' WHEN max(h.gameweek) = s.gameweek THEN 'in' ELSE 'out' END
               AS direction,
           s.previous_gameweek
    FROM squad_steps s JOIN holdings h USING (season_id, manager_id)
    WHERE s.previous_gameweek IS NOT NULL AND h.gameweek IN (s.gameweek, s.previous_gameweek)
    GROUP BY s.season_id, s.manager_id, s.gameweek, h.id, s.previous_gameweek
),
scored_picks AS (
    SELECT picks.*, minutes, coalesce(lines.points, 0) AS points,
           coalesce(multiplier * lines.points, 0) AS earned
    FROM picks LEFT JOIN lines USING (season_id, gameweek, id)
),
scores AS (
    SELECT season_id, manager_id, gameweek, sum(earned)::BIGINT AS score
    FROM scored_picks JOIN played USING (season_id, gameweek)
    GROUP BY ALL
),
members AS (
    SELECT DISTINCT season_id, league_id, manager_id FROM mini_league_members
    WHERE manager_id IS NOT NULL
),

-- The gameweek summary.
chosen_gameweeks AS (
    SELECT DISTINCT season_id, gameweek
    FROM backfill_requests JOIN all_gameweeks ON gameweek_key = gameweek::VARCHAR
),
statuses AS (
    SELECT season_id, gameweek,
           CASE
               WHEN season_id NOT IN (SELECT season_id FROM usable WHERE feed = 'bootstrap')
                   THEN 'no_bootstrap'
               WHEN EXISTS (SELECT 1 FROM sides_ahead s
                            WHERE s.season_id = p.season_id AND s.gameweek = p.gameweek
                              AND s.team_to_play IS NULL) THEN 'unknown_opponent'
               ELSE 'written'
           END AS status
    FROM played p
),
described_entries AS (
    SELECT * EXCLUDE (fetch_id, seq, status, complete)
    FROM stat_entries
    JOIN statuses USING (season_id, gameweek)
    LEFT JOIN player_snapshot USING (season_id, id)
    LEFT JOIN ticker USING (season_id, gameweek, team_id)
    WHERE status = 'written'
),
stored_summary AS (
    SELECT season_id, id, gameweek, minutes, goals_scored, assists, goals_conceded, bonus,
           total_points, influence, creativity, threat, ict_index, expected_goals, expected_assists,
           expected_goal_involvements, expected_goals_conceded,
           first_name, second_name, full_name, team_id, position, team_name,
           my_team_position, multiplier, is_captain, is_vice_captain,
           team_to_play_1, team_to_play_2, team_to_play_3, team_to_play_4, team_to_play_5,
           coalesce(array_to_string(list_transform(
               list_sort(list_filter(json_keys(stats), lambda name: NOT list_contains(counts || metrics, name))),
               lambda name: concat_ws('=', name, stats ->> ('/' || name))), ','), '') AS other_stats
    FROM described_entries e LEFT JOIN my_picks USING (season_id, gameweek, id), stat_names
),
summary AS (SELECT * EXCLUDE (other_stats) FROM stored_summary)
