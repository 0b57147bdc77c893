-- uses: current_sides
SELECT game_id, side.team_id, opponent_abbr, teams.team_id AS opponent_id, full_name AS opponent_name
FROM (SELECT *, nullif(string_split(trim(matchup, ' '), ' ')[-1], '') AS opponent_abbr FROM current_sides) side
LEFT JOIN teams ON lower(abbr) = lower(opponent_abbr)
QUALIFY row_number() OVER (PARTITION BY game_id, side.team_id ORDER BY teams.team_id) = 1
