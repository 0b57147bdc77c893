-- uses: numeric_columns, feature_cells
SELECT feature, count(value) AS n_values,
    CASE WHEN min(value) < max(value) THEN nullif(corr(value, y_true::INTEGER), 'nan') END AS correlation,
    coalesce(abs(correlation) > 0.05, false) AS kept
FROM (SELECT column_name AS feature FROM numeric_columns WHERE dataset = 'game_features')
LEFT JOIN (SELECT * FROM feature_cells WHERE split = 'train') USING (feature)
GROUP BY feature
