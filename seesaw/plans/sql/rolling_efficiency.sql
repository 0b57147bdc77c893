-- uses: current_logs, box_efficiency
SELECT game_id, team_id,
    avg(pace) OVER recent AS pace_l10,
    avg(offensive_rating) OVER recent AS offensive_rating_l10,
    avg(defensive_rating) OVER recent AS defensive_rating_l10
FROM current_logs JOIN box_efficiency USING (game_id, team_id)
WINDOW recent AS (PARTITION BY team_id, season ORDER BY game_date, game_id ROWS 9 PRECEDING)
