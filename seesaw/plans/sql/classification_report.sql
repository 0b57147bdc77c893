-- uses: judged_predictions
WITH classes AS (
    SELECT model, split, class::VARCHAR AS report_row,
        coalesce(avg((y_true = class)::INTEGER) FILTER (y_pred = class), 0) AS precision,
        coalesce(avg((y_pred = class)::INTEGER) FILTER (y_true = class), 0) AS recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
        count(*) FILTER (y_true = class) AS support
    FROM (SELECT *, unnest([false, true]) AS class FROM judged_predictions WHERE y_pred IS NOT NULL)
    GROUP BY model, split, class
)
SELECT * FROM classes
UNION ALL
SELECT model, split, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model, split
UNION ALL
SELECT model, split, 'weighted avg',
    weighted_avg(precision, support), weighted_avg(recall, support), weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY model, split
