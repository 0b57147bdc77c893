-- uses: current_logs, game_context, rolling_means, rolling_four_factors, rolling_volatility
-- uses: rolling_outcome_rates, streaks, scoring_trend, rolling_efficiency
SELECT * FROM (SELECT game_id, team_id, season, game_date FROM current_logs)
JOIN game_context USING (game_id, team_id)
JOIN rolling_means USING (game_id, team_id)
JOIN rolling_four_factors USING (game_id, team_id)
JOIN rolling_volatility USING (game_id, team_id)
JOIN rolling_outcome_rates USING (game_id, team_id)
JOIN streaks USING (game_id, team_id)
JOIN scoring_trend USING (game_id, team_id)
JOIN rolling_efficiency USING (game_id, team_id)
