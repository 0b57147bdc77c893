-- The profiled numeric columns, which have a result even when their table is empty.
SELECT dataset, column_name
FROM (
    SELECT 'game_features' AS dataset, * FROM (DESCRIBE game_features)
    UNION ALL SELECT 'team_games', * FROM (DESCRIBE team_games)
    UNION ALL SELECT 'box_players', * FROM (DESCRIBE box_players)
)
WHERE column_type IN ('INTEGER', 'BIGINT', 'DOUBLE') AND column_name NOT IN ('team_id', 'player_id')
