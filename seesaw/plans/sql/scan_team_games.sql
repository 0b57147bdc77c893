-- uses: current_logs
SELECT * EXCLUDE (fetched_at), row_number() OVER (PARTITION BY team_id ORDER BY game_date, game_id) AS game_no
FROM current_logs WHERE season = '2023-24'
