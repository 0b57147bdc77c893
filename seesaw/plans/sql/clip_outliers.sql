-- uses: feature_cells
SELECT game_id, split,
    max(value) FILTER (feature = 'spread_line') AS spread_line,
    max(value) FILTER (feature = 'total_line') AS total_line,
    max(value) FILTER (feature = 'rating_gap') AS rating_gap,
    max(value) FILTER (feature = 'swing_index') AS swing_index,
    max(value) FILTER (feature = 'injury_impact') AS injury_impact,
    max(value) FILTER (feature = 'travel_km') AS travel_km,
    max(value) FILTER (feature = 'tickets_sold') AS tickets_sold,
    max(value) FILTER (feature = 'referee_foul_rate') AS referee_foul_rate,
    max(value) FILTER (feature = 'is_rivalry') AS is_rivalry,
    max(value) FILTER (feature = 'period_minutes') AS period_minutes
FROM (
    SELECT game_id, split, y_true, feature,
        CASE WHEN value < lower_bound THEN lower_bound WHEN value > upper_bound THEN upper_bound ELSE value END AS value
    FROM feature_cells
    LEFT JOIN (
        SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
            q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
        FROM feature_cells WHERE split = 'train' GROUP BY feature
    ) USING (feature)
    WHERE split IS NOT NULL
)
GROUP BY game_id, split
