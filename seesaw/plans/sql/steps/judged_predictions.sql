-- The distinct logged predictions of labelled games. The probability is null unless it lies from 0 to 1.
SELECT DISTINCT game_id, model, split, both_teams_led_5plus AS y_true, y_pred,
    CASE WHEN isfinite(y_prob) AND y_prob BETWEEN 0 AND 1 THEN y_prob END AS y_prob
FROM prediction_log JOIN game_features USING (game_id)
WHERE both_teams_led_5plus IS NOT NULL
