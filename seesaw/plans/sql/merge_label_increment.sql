-- uses: carried_scores, game_labels
SELECT * FROM game_labels
JOIN (
    SELECT game_id,
        CASE WHEN max(fetched_at) < '2024-01-01' THEN 'kept' WHEN min(fetched_at) < '2024-01-01' THEN 'updated'
        ELSE 'inserted' END AS action
    FROM plays GROUP BY game_id
) USING (game_id)
LEFT JOIN (
    SELECT game_id, max(margin) >= 5 AND abs(min(margin)) >= 5 AS previous_label
    FROM carried_scores WHERE fetched_at < '2024-01-01' GROUP BY game_id, fetched_at
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY game_id)
) USING (game_id)
