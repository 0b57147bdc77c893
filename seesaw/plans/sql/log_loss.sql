-- uses: judged_predictions
SELECT model, split, count(y_prob) AS scored,
    CASE WHEN count(DISTINCT y_true) FILTER (y_prob IS NOT NULL) = 2 THEN
        avg(-ln(least(greatest(if(y_true, y_prob, 1 - y_prob), 2 ** -52), 1 - 2 ** -52))) FILTER (y_prob IS NOT NULL)
    END AS log_loss
FROM judged_predictions GROUP BY model, split
