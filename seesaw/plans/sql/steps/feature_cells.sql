-- One row per distinct game and feature. The value is null unless it is finite; unlabelled games have no split.
-- uses: split_games
SELECT game_id, game_date, split, y_true, feature, CASE WHEN isfinite(cell) THEN cell END AS value
FROM (
    SELECT DISTINCT game_id, game_date, COLUMNS(* EXCLUDE (game_id, game_date, both_teams_led_5plus))::DOUBLE
    FROM game_features
) UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (game_id, game_date))))
LEFT JOIN split_games USING (game_id, game_date)
