-- uses: judged_predictions
WITH days AS (
    SELECT model, split, game_date, count(*) AS bets, count(*) FILTER (y_pred = y_true) AS wins,
        wins * 10000 / 110 - 100 * (bets - wins) AS profit
    FROM judged_predictions JOIN (SELECT DISTINCT game_id, game_date FROM game_features) USING (game_id)
    WHERE y_pred IS NOT NULL AND y_prob > 0.6::DOUBLE
    GROUP BY model, split, game_date
)
SELECT *, greatest(max(cumulative_profit) OVER so_far, 0) - cumulative_profit AS drawdown
FROM (SELECT *, sum(profit) OVER (PARTITION BY model, split ORDER BY game_date) AS cumulative_profit FROM days)
WINDOW so_far AS (PARTITION BY model, split ORDER BY game_date)
