-- uses: current_logs
SELECT game_id, team_id,
    stddev_samp(pts) OVER recent AS std_pts_scored,
    avg(pts) OVER recent - avg(pts) OVER (PARTITION BY team_id, season ORDER BY game_date, game_id) AS pts_trend
FROM current_logs
WINDOW recent AS (PARTITION BY team_id, season ORDER BY game_date, game_id ROWS 9 PRECEDING)
