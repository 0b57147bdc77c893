SELECT model, day, predictions, judged, correct,
    correct / nullif(judged, 0) AS accuracy,
    bets,
    winnings / 110 AS profit,
    sum(correct) OVER recent / nullif(sum(judged) OVER recent, 0) AS recent_accuracy,
    sum(winnings) OVER recent / 110 AS recent_profit
FROM (
    SELECT model, scored_at::DATE AS day,
        count(*) AS predictions,
        count(hit) AS judged,
        count(*) FILTER (hit) AS correct,
        count(hit) FILTER (confident) AS bets,
        coalesce(sum(CASE WHEN hit THEN 10000 WHEN NOT hit THEN -11000 END) FILTER (confident), 0) AS winnings
    FROM (
        SELECT DISTINCT game_id, model, scored_at, y_pred = both_teams_led_5plus AS hit,
            isfinite(y_prob) AND y_prob > 0.6::DOUBLE AND y_prob <= 1 AS confident
        FROM prediction_log LEFT JOIN game_features USING (game_id)
    )
    GROUP BY model, day
)
WINDOW recent AS (PARTITION BY model ORDER BY day RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
