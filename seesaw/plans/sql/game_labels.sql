-- uses: carried_scores, lead_changes
SELECT game_id,
    home_max_lead >= 5 AND away_max_lead >= 5 AS both_teams_led_5plus,
    home_max_lead,
    away_max_lead,
    CASE WHEN home_max_lead IS NOT NULL THEN coalesce(changes, 0) END AS total_lead_changes,
    game_volatility_score,
    5::BIGINT AS threshold
FROM (
    SELECT game_id, trunc(max(margin))::BIGINT AS home_max_lead, trunc(abs(min(margin)))::BIGINT AS away_max_lead,
        stddev_pop(margin) AS game_volatility_score
    FROM carried_scores WHERE is_current GROUP BY game_id
)
LEFT JOIN (SELECT game_id, count(*) AS changes FROM lead_changes GROUP BY game_id) USING (game_id)
