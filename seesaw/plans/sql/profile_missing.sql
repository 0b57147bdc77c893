WITH cells AS (
    SELECT 'game_features' AS dataset, * FROM (
        SELECT COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan')
        FROM game_features
    ) UNPIVOT (is_missing FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'team_games' AS dataset, * FROM (
        SELECT COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan') FROM team_games
    ) UNPIVOT (is_missing FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'plays' AS dataset, * FROM (
        SELECT COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan') FROM plays
    ) UNPIVOT (is_missing FOR column_name IN (COLUMNS(*)))
)
SELECT dataset, column_name, count(*) FILTER (is_missing) AS missing, 100 * missing / count(*) AS missing_pct,
    (sum(missing) OVER (PARTITION BY dataset))::BIGINT AS total_missing
FROM cells GROUP BY dataset, column_name HAVING missing > 0
