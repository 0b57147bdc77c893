-- uses: judged_predictions
SELECT model, split,
    count(y_pred) FILTER (y_prob > 0.6::DOUBLE) AS total_bets,
    count(*) FILTER (y_prob > 0.6::DOUBLE AND y_pred = y_true) AS wins,
    total_bets - wins AS losses,
    100 * total_bets::DOUBLE AS total_wagered,
    wins * 10000 / 110 - 100 * losses AS total_profit,
    total_profit / greatest(total_bets, 1) AS roi,
    100 * wins / greatest(total_bets, 1) AS win_rate
FROM judged_predictions GROUP BY model, split
