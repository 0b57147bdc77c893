-- uses: logged_scores
SELECT model, accuracy, precision, recall, f1, roc_auc,
    (row_number() OVER (ORDER BY accuracy DESC NULLS LAST, first_scored_at, model))::INTEGER AS accuracy_rank,
    (row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, first_scored_at, model))::INTEGER AS auc_rank
FROM logged_scores WHERE split = 'validation'
