-- uses: game_labels
SELECT * FROM game_labels
