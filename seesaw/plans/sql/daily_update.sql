-- uses: games_on_day, game_labels, rows_per_game
SELECT game_id, game_date,
    both_teams_led_5plus, home_max_lead, away_max_lead, total_lead_changes, game_volatility_score, threshold,
    play_rows, box_team_rows, box_player_rows
FROM games_on_day JOIN game_labels USING (game_id) JOIN rows_per_game USING (game_id)
WHERE relative_day <> 'tomorrow' AND boxed
