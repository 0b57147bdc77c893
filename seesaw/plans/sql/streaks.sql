-- uses: current_logs
SELECT game_id, team_id,
    CASE wl WHEN 'W' THEN 1 WHEN 'L' THEN -1 ELSE 0 END
        * row_number() OVER (PARTITION BY team_id, season, wl, run ORDER BY game_date, game_id) AS current_streak
FROM (
    SELECT *, row_number() OVER (PARTITION BY team_id, season ORDER BY game_date, game_id)
        - row_number() OVER (PARTITION BY team_id, season, wl ORDER BY game_date, game_id) AS run
    FROM current_logs
)
