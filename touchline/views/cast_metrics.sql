SELECT season_id, gameweek, id, influence, creativity, threat, ict_index, expected_goals,
       expected_assists, expected_goal_involvements, expected_goals_conceded
FROM stat_entries
