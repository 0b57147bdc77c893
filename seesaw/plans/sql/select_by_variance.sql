-- uses: numeric_columns, feature_cells
SELECT feature, count(value) AS n_values, var_samp(value) AS variance, coalesce(variance > 0.05, false) AS kept
FROM (SELECT column_name AS feature FROM numeric_columns WHERE dataset = 'game_features')
LEFT JOIN (SELECT * FROM feature_cells WHERE split = 'train') USING (feature)
GROUP BY feature
