-- uses: current_schedule
SELECT game_id, game_date,
    printf('%04d-%02d', start_year, (start_year + 1) % 100) AS date_season,
    start_year = 2023 AS is_current_season,
    month(game_date) NOT BETWEEN 5 AND 9 AS in_season,
    game_date - 1 AS previous_day,
    game_date + 1 AS next_day,
    strftime(game_date, '%m/%d/%Y') AS request_date,
    strftime(game_date, '%Y-%m-%d') AS file_date
FROM (SELECT *, year(game_date - INTERVAL 9 MONTH) AS start_year FROM current_schedule)
