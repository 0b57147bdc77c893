-- uses: feature_cells
SELECT game_id, game_date,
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
    SELECT game_id, game_date, feature,
        coalesce(last_value(value IGNORE NULLS) OVER (PARTITION BY feature ORDER BY game_date, game_id), 0) AS value
    FROM feature_cells
)
GROUP BY game_id, game_date
