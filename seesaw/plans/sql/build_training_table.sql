-- uses: matchup_features, game_labels
SELECT game_id, game_date, both_teams_led_5plus,
    matchup_features.* EXCLUDE (game_id, game_date, home_team_id, away_team_id)
FROM matchup_features JOIN game_labels USING (game_id)
WHERE both_teams_led_5plus IS NOT NULL
