-- uses: judged_predictions
WITH predicted AS (
    SELECT model, split, cutoff_pct, y_true, y_prob > cutoff_pct / 100 AS y_pred
    FROM (SELECT *, unnest(range(5, 100, 5))::INTEGER AS cutoff_pct FROM judged_predictions WHERE y_prob IS NOT NULL)
), counted AS (
    SELECT model, split, cutoff_pct,
        count(*) FILTER (NOT y_true AND NOT y_pred) AS tn,
        count(*) FILTER (NOT y_true AND y_pred) AS fp,
        count(*) FILTER (y_true AND NOT y_pred) AS fn,
        count(*) FILTER (y_true AND y_pred) AS tp
    FROM predicted GROUP BY model, split, cutoff_pct
)
SELECT model, split, cutoff_pct, tp + fp AS predicted_true,
    (tp + tn) / (tn + fp + fn + tp) AS accuracy,
    tp / greatest(tp + fp, 1) AS precision,
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    row_number() OVER (PARTITION BY model, split ORDER BY tp + tn DESC, cutoff_pct) = 1 AS is_best
FROM counted
