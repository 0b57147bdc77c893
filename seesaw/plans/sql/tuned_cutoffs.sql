-- uses: threshold_sweep
WITH tested AS (SELECT model, cutoff_pct, accuracy FROM threshold_sweep WHERE split = 'test')
SELECT model, cutoff_pct, chosen.accuracy AS validation_accuracy, tested.accuracy AS test_accuracy,
    test_accuracy_at_half
FROM threshold_sweep chosen
LEFT JOIN tested USING (model, cutoff_pct)
LEFT JOIN (SELECT model, accuracy AS test_accuracy_at_half FROM tested WHERE cutoff_pct = 50) USING (model)
WHERE split = 'validation' AND is_best
