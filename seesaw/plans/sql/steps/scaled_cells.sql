-- The prepared features as z-scores of the training games.
-- uses: prepared_cells
SELECT game_id, split, y_true, feature, varies, if(abs(z) <= 1e-9, 0, z) AS value
FROM (
    SELECT *, (value - centre) / if(varies, deviation, 1) AS z
    FROM prepared_cells
    JOIN (
        SELECT feature, avg(value) AS centre, stddev_pop(value) AS deviation, min(value) < max(value) AS varies
        FROM prepared_cells WHERE split = 'train' GROUP BY feature
    ) USING (feature)
)
