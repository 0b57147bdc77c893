-- The latest game list row of each game and team.
SELECT *, CASE WHEN contains(matchup, '@') THEN 0 ELSE 1 END AS is_home FROM games
QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY fetched_at DESC) = 1
