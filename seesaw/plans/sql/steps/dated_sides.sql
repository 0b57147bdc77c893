-- The season and date of each team-game: by its latest listing, or by its latest log if it was never listed.
-- uses: current_sides, current_logs
SELECT game_id, team_id, season, game_date FROM current_sides
UNION ALL
SELECT game_id, team_id, season, game_date FROM current_logs ANTI JOIN current_sides USING (game_id, team_id)
