-- uses: games_on_day, rows_per_game
SELECT DATE '2024-03-15' AS as_of,
    count(*) FILTER (relative_day = 'yesterday') AS yesterday_games,
    count(*) FILTER (relative_day = 'today') AS today_games,
    count(*) AS games_found,
    count(*) FILTER (boxed) AS games_stored
FROM games_on_day LEFT JOIN rows_per_game USING (game_id)
WHERE relative_day <> 'tomorrow'
