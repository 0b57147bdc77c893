-- uses: current_schedule
SELECT game_id, season, game_date FROM current_schedule
WHERE game_date <= '2024-03-15' AND game_id NOT IN (SELECT game_id FROM plays)
