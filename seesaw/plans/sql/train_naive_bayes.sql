-- uses: split_games, scaled_cells
WITH classes AS (
    SELECT feature, y_true AS class, avg(value) AS centre, var_pop(value) + 1e-9 AS variance
    FROM scaled_cells WHERE split = 'train' AND varies GROUP BY feature, y_true
), evidence AS (
    SELECT game_id, sum(if(class, -0.5, 0.5) * (ln(variance) + (value - centre) ** 2 / variance)) AS log_ratio
    FROM scaled_cells JOIN classes USING (feature) GROUP BY game_id
), priors AS (
    SELECT *, avg(y_true::INTEGER) FILTER (split = 'train') OVER () AS share FROM split_games
)
SELECT game_id, split, y_true, 1 / (1 + (1 - share) / share * exp(-coalesce(log_ratio, 0))) AS y_prob,
    y_prob > 0.5 AS y_pred
FROM priors LEFT JOIN evidence USING (game_id)
WHERE share > 0 AND share < 1
