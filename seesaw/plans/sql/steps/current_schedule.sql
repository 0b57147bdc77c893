-- The row that represents each game.
SELECT * FROM games
QUALIFY row_number() OVER (
    PARTITION BY game_id ORDER BY fetched_at DESC, coalesce(contains(matchup, '@'), false), team_id
) = 1
