-- The latest game log row of each game and team, without non-finite numbers.
SELECT * REPLACE (
    CASE WHEN isfinite(plus_minus) THEN plus_minus END AS plus_minus,
    CASE WHEN isfinite(minutes) THEN minutes END AS minutes
)
FROM team_games
QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY fetched_at DESC) = 1
