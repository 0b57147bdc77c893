-- uses: season_games_csv, rows_per_game
SELECT season,
    count(*) AS total_games,
    count(play_rows) AS successful_pbp,
    count(*) FILTER (boxed) AS successful_boxscores,
    coalesce(sum(play_rows), 0)::BIGINT AS play_rows,
    coalesce(sum(box_team_rows) FILTER (boxed), 0)::BIGINT AS box_team_rows,
    coalesce(sum(box_player_rows) FILTER (boxed), 0)::BIGINT AS box_player_rows,
    coalesce(string_agg(game_id, ',' ORDER BY game_id) FILTER (play_rows IS NULL), '') AS failed_games
FROM season_games_csv LEFT JOIN rows_per_game USING (game_id)
GROUP BY season
