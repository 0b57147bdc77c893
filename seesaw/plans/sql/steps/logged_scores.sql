-- The headline metrics per model and split, with the time of the model's first prediction.
-- uses: classification_metrics, roc_auc
SELECT model, split, first_scored_at, accuracy, precision, recall, f1, areas.roc_auc
FROM roc_auc areas
LEFT JOIN classification_metrics USING (model, split)
JOIN (SELECT model, min(scored_at) AS first_scored_at FROM prediction_log GROUP BY model) USING (model)
