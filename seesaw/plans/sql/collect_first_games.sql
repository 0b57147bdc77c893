-- uses: season_games_csv, rows_per_game
SELECT game_id, row_number() OVER (ORDER BY game_id) AS position, game_date, coalesce(play_rows, 0) AS play_rows,
    count(*) OVER () AS season_games
FROM season_games_csv LEFT JOIN rows_per_game USING (game_id)
WHERE season = '2022-23'
QUALIFY position <= 10
