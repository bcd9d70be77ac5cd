SELECT season_id, gameweek, id, minutes, goals_scored, assists, goals_conceded, bonus, total_points,
       stats ->> 'influence' AS influence,
       stats ->> 'creativity' AS creativity,
       stats ->> 'threat' AS threat,
       stats ->> 'ict_index' AS ict_index,
       stats ->> 'expected_goals' AS expected_goals,
       stats ->> 'expected_assists' AS expected_assists,
       stats ->> 'expected_goal_involvements' AS expected_goal_involvements,
       stats ->> 'expected_goals_conceded' AS expected_goals_conceded
FROM stat_entries
