-- uses: current_logs
SELECT game_id, team_id,
    stddev_samp(plus_minus) OVER recent AS std_point_diff,
    std_point_diff / (1 + abs(avg(plus_minus) OVER recent)) AS cv_point_diff
FROM current_logs
WINDOW recent AS (PARTITION BY team_id, season ORDER BY game_date, game_id ROWS 9 PRECEDING)
