-- uses: current_schedule, game_labels
SELECT game_id, season, game_date, both_teams_led_5plus
FROM current_schedule JOIN game_labels USING (game_id)
WHERE game_id IN (SELECT game_id FROM box_teams) AND game_id IN (SELECT game_id FROM box_players)
