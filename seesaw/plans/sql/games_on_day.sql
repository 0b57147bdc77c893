-- uses: current_schedule
SELECT game_id, ['yesterday', 'today', 'tomorrow'][game_date - DATE '2024-03-13'] AS relative_day, game_date, matchup
FROM current_schedule
WHERE season = '2023-24' AND season_type = 'Regular Season' AND game_date BETWEEN '2024-03-14' AND '2024-03-16'
