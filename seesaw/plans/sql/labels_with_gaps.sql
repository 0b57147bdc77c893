-- uses: current_schedule, game_labels
SELECT game_id, game_date,
    both_teams_led_5plus, home_max_lead, away_max_lead, total_lead_changes, game_volatility_score,
    5::BIGINT AS threshold
FROM current_schedule LEFT JOIN game_labels USING (game_id)
