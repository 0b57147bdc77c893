-- The labelled games' features, filled with the training mean and then clipped to the training fences.
-- uses: feature_cells
WITH filled AS (
    SELECT * REPLACE (coalesce(value, avg(value) FILTER (split = 'train') OVER (PARTITION BY feature), 0) AS value)
    FROM feature_cells
)
SELECT game_id, split, y_true, feature,
    CASE WHEN value < lower_bound THEN lower_bound WHEN value > upper_bound THEN upper_bound ELSE value END AS value
FROM filled
LEFT JOIN (
    SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM filled WHERE split = 'train' GROUP BY feature
) USING (feature)
WHERE split IS NOT NULL
