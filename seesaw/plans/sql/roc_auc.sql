-- The Mann-Whitney statistic, from the mid-ranks of the positives.
-- uses: judged_predictions
SELECT model, split, count(y_prob) FILTER (y_true) AS positives, count(y_prob) FILTER (NOT y_true) AS negatives,
    (sum(mid_rank) FILTER (y_true AND y_prob IS NOT NULL) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS roc_auc
FROM (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
    FROM judged_predictions
    WINDOW ascending AS (PARTITION BY model, split ORDER BY y_prob NULLS LAST)
)
GROUP BY model, split
