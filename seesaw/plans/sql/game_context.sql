-- uses: current_logs
SELECT game_id, team_id,
    if(contains(matchup, '@'), 0, 1) AS is_home,
    (game_date - lag(game_date) OVER (PARTITION BY team_id, season ORDER BY game_date, game_id) - 1)::INTEGER
        AS rest_days,
    if(rest_days = 0, 1, 0) AS back_to_back
FROM current_logs
