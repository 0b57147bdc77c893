SELECT model, date_trunc('month', scored_at)::DATE AS month_start,
    count(*) AS predictions,
    count(hit) AS judged,
    count(*) FILTER (hit) AS correct,
    avg(hit::INTEGER) AS accuracy,
    count(hit) FILTER (confident) AS bets,
    coalesce(sum(CASE WHEN hit THEN 10000 WHEN NOT hit THEN -11000 END) FILTER (confident), 0) / 110 AS profit
FROM (
    SELECT DISTINCT game_id, model, scored_at, y_pred = both_teams_led_5plus AS hit,
        isfinite(y_prob) AND y_prob > 0.6::DOUBLE AND y_prob <= 1 AS confident
    FROM prediction_log LEFT JOIN game_features USING (game_id)
)
GROUP BY model, month_start
