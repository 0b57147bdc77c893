-- uses: game_context
SELECT game_id, home.team_id AS home_team_id, away.team_id AS away_team_id,
    home.rest_days AS home_rest_days, away.rest_days AS away_rest_days, home.rest_days - away.rest_days AS rest_diff
FROM game_context home JOIN game_context away USING (game_id)
WHERE home.is_home = 1 AND away.is_home = 0
    AND game_id IN (SELECT game_id FROM game_context GROUP BY game_id HAVING count(*) = 2)
