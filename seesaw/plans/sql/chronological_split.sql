-- uses: split_games
SELECT game_id, game_date, position, split FROM split_games
