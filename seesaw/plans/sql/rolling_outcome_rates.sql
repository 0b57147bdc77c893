-- uses: current_logs
SELECT game_id, team_id,
    count(*) FILTER (abs(plus_minus) <= 5) OVER recent / count(*) OVER recent AS close_game_pct,
    count(*) FILTER (abs(plus_minus) >= 15) OVER recent / count(*) OVER recent AS blowout_pct,
    count(*) FILTER (wl = 'W') OVER recent / count(*) OVER recent AS win_pct
FROM current_logs
WINDOW recent AS (PARTITION BY team_id, season ORDER BY game_date, game_id ROWS 9 PRECEDING)
