-- uses: judged_predictions
SELECT model, split, least(floor(y_prob * 10), 9)::INTEGER AS bin, count(*) AS games, avg(y_prob) AS mean_prob,
    avg(y_true::INTEGER) AS observed_rate
FROM judged_predictions WHERE y_prob IS NOT NULL GROUP BY model, split, bin
