-- uses: logged_scores
WITH scores AS (
    UNPIVOT logged_scores ON accuracy, precision, recall, f1, roc_auc INTO NAME metric VALUE score
)
SELECT metric, model, score AS validation_score, test_score
FROM scores LEFT JOIN (SELECT model, metric, score AS test_score FROM scores WHERE split = 'test') USING (model, metric)
WHERE split = 'validation'
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY score DESC, first_scored_at, model) = 1
