-- uses: judged_predictions
SELECT model, split,
    count(*) FILTER (NOT y_true AND NOT y_pred) AS tn,
    count(*) FILTER (NOT y_true AND y_pred) AS fp,
    count(*) FILTER (y_true AND NOT y_pred) AS fn,
    count(*) FILTER (y_true AND y_pred) AS tp,
    (tp + tn) / (tn + fp + fn + tp) AS accuracy,
    tp / greatest(tp + fp, 1) AS precision,
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    tn / greatest(tn + fp, 1) AS specificity
FROM judged_predictions WHERE y_pred IS NOT NULL GROUP BY model, split
