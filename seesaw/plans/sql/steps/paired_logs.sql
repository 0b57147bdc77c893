-- The current game logs with the opponent, where a game has exactly two teams.
-- uses: current_logs
SELECT own.*, other.team_id AS opp_team_id, other.pts AS pts_allowed, other.dreb AS dreb_opp
FROM (SELECT *, count(*) OVER (PARTITION BY game_id) AS sides FROM current_logs) own
LEFT JOIN current_logs other ON own.sides = 2 AND other.game_id = own.game_id AND other.team_id <> own.team_id
