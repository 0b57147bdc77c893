-- Every cell of the profiled numeric columns; the value is null unless it is finite.
SELECT dataset, column_name, CASE WHEN isfinite(cell) THEN cell END AS value
FROM (
    SELECT 'game_features' AS dataset, *
    FROM (SELECT COLUMNS(* EXCLUDE (game_id, game_date, both_teams_led_5plus))::DOUBLE FROM game_features)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'team_games' AS dataset, *
    FROM (SELECT COLUMNS(* EXCLUDE (game_id, team_id, season, game_date, matchup, wl, fetched_at))::DOUBLE
        FROM team_games)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'box_players' AS dataset, *
    FROM (SELECT COLUMNS(* EXCLUDE (game_id, team_id, player_id, remark, fetched_at))::DOUBLE FROM box_players)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
