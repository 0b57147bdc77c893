-- uses: current_logs, rolling_outcome_rates, rolling_volatility, streaks
SELECT game_id, team_id, season,
    avg(pts) OVER (played ROWS 4 PRECEDING) AS pts_l5,
    avg(pts) OVER (played ROWS 9 PRECEDING) AS pts_l10,
    avg(pts) OVER (played ROWS 19 PRECEDING) AS pts_l20,
    win_pct, std_point_diff, current_streak
FROM current_logs
JOIN rolling_outcome_rates USING (game_id, team_id)
JOIN rolling_volatility USING (game_id, team_id)
JOIN streaks USING (game_id, team_id)
WINDOW played AS (PARTITION BY team_id, season ORDER BY game_date, game_id)
