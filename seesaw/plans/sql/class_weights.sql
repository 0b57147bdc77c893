-- uses: split_games
SELECT game_id, y_true,
    count(*) OVER () / (2 * count(*) OVER (PARTITION BY y_true)) AS balanced_weight,
    if(y_true, count(*) FILTER (NOT y_true) OVER () / count(*) FILTER (y_true) OVER (), 1) AS boosting_weight
FROM split_games WHERE split = 'train'
