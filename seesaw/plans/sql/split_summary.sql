-- uses: split_games
SELECT coalesce(split, 'all') AS split, count(*) AS games, min(game_date) AS first_date, max(game_date) AS last_date,
    count(*) FILTER (y_true) AS positives, count(*) FILTER (NOT y_true) AS negatives
FROM split_games GROUP BY ROLLUP (split_games.split) HAVING count(*) > 0
