-- uses: dedup_games
WITH sides AS (
    SELECT 'games' AS feed, game_id, team_id AS row_id, fetched_at, season FROM games
    UNION ALL SELECT 'team_games', game_id, team_id, fetched_at, season FROM team_games
),
details AS (
    SELECT 'plays' AS feed, game_id, seq AS row_id, fetched_at FROM plays
    UNION ALL SELECT 'box_teams', game_id, team_id, fetched_at FROM box_teams
    UNION ALL SELECT 'box_players', game_id, player_id, fetched_at FROM box_players
),
placed AS (
    SELECT feed, game_id, row_id, fetched_at, fetched_at = first_value(fetched_at) OVER newest AS is_current,
        first_value(season) OVER newest AS season_text
    FROM sides WINDOW newest AS (PARTITION BY feed, game_id, row_id ORDER BY fetched_at DESC)
    UNION ALL
    SELECT feed, game_id, row_id, fetched_at, fetched_at = max(fetched_at) OVER (PARTITION BY feed, game_id), season
    FROM details LEFT JOIN dedup_games USING (game_id)
),
once AS (SELECT *, count(*) AS copies FROM placed GROUP BY ALL)
SELECT feed, if(regexp_full_match(season_text, '[0-9]{4}-[0-9]{2}'), season_text, 'unknown') AS season,
    sum(copies)::BIGINT AS rows_read, sum(copies - 1)::BIGINT AS repeated_rows,
    count(*) FILTER (NOT is_current) AS outdated_rows, count(*) FILTER (is_current) AS stored_rows,
    count(DISTINCT game_id) AS stored_games
FROM once GROUP BY ALL
