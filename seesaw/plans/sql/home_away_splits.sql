-- uses: current_logs
SELECT game_id, team_id, is_home,
    count(*) OVER recent AS venue_games,
    avg(pts) OVER recent AS venue_pts,
    avg(plus_minus) OVER recent AS venue_plus_minus,
    avg(if(wl = 'W', 1, 0)) OVER recent AS venue_win_pct
FROM (SELECT *, if(contains(matchup, '@'), 0, 1) AS is_home FROM current_logs)
WINDOW recent AS (PARTITION BY team_id, season, is_home ORDER BY game_date, game_id ROWS 9 PRECEDING)
