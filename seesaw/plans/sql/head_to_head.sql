-- uses: current_logs, game_labels
SELECT game_id, low_team_id, high_team_id, game_date,
    count(*) OVER earlier AS meetings,
    count(both_teams_led_5plus) OVER earlier AS labelled_meetings,
    avg(both_teams_led_5plus::INTEGER) OVER earlier AS both_led_rate
FROM (
    SELECT game_id, min(team_id) AS low_team_id, max(team_id) AS high_team_id, min(game_date) AS game_date
    FROM current_logs GROUP BY game_id HAVING count(*) = 2
)
LEFT JOIN game_labels USING (game_id)
WINDOW earlier AS (
    PARTITION BY low_team_id, high_team_id ORDER BY game_date
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
)
