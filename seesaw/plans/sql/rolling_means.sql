-- uses: current_logs
SELECT game_id, team_id,
    avg(COLUMNS('^(pts|fga|fgm|fg3m|fta|ftm|oreb|dreb|ast|tov|stl|blk|pf)$'))
        OVER (played ROWS 9 PRECEDING) AS '\1_l10',
    avg(COLUMNS('^(pts|fga|fgm|fg3m|fta|ftm|oreb|dreb|ast|tov|stl|blk|pf)$'))
        OVER (played ROWS 19 PRECEDING) AS '\1_l20'
FROM current_logs
WINDOW played AS (PARTITION BY team_id, season ORDER BY game_date, game_id)
