-- uses: feature_cells
WITH RECURSIVE in_turn AS (
    SELECT *, list_position([
        'spread_line', 'total_line', 'rating_gap', 'swing_index', 'injury_impact', 'travel_km',
        'tickets_sold', 'referee_foul_rate', 'is_rivalry', 'period_minutes'
    ], feature) AS turn
    FROM feature_cells
), survivors(game_id, turn) AS (
    SELECT DISTINCT game_id, 1 FROM feature_cells WHERE split IS NOT NULL
    UNION ALL
    SELECT game_id, turn + 1
    FROM (
        SELECT *, quantile_cont(value, [0.25, 0.75]) FILTER (split = 'train') OVER () AS q
        FROM survivors JOIN in_turn USING (game_id, turn)
    )
    WHERE value BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1])
)
SELECT game_id, split, y_true,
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
FROM feature_cells WHERE game_id IN (SELECT game_id FROM survivors WHERE turn = 11)
GROUP BY game_id, split, y_true
