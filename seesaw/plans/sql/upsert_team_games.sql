-- uses: current_logs
SELECT * FROM current_logs
JOIN (
    SELECT game_id, team_id,
        CASE WHEN max(fetched_at) < '2024-01-01' THEN 'kept' WHEN min(fetched_at) < '2024-01-01' THEN 'updated'
        ELSE 'inserted' END AS action
    FROM team_games GROUP BY game_id, team_id
) USING (game_id, team_id)
