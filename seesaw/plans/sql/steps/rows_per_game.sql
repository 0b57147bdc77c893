-- The current rows of each game with plays; box score counts are null where that feed lacks the game.
-- uses: current_plays, current_box_teams, current_box_players
SELECT *, box_team_rows IS NOT NULL AND box_player_rows IS NOT NULL AS boxed
FROM (SELECT game_id, count(*) AS play_rows FROM current_plays GROUP BY game_id)
LEFT JOIN (SELECT game_id, count(*) AS box_team_rows FROM current_box_teams GROUP BY game_id) USING (game_id)
LEFT JOIN (SELECT game_id, count(*) AS box_player_rows FROM current_box_players GROUP BY game_id) USING (game_id)
