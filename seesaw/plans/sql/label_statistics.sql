-- uses: current_schedule, game_labels
SELECT if(grouping(season) = 1, 'all', season) AS scope,
    count(*) AS total_games,
    count(*) FILTER (both_teams_led_5plus) AS both_teams_led_count,
    both_teams_led_count / greatest(total_games, 1) AS both_teams_led_pct,
    avg(home_max_lead) AS avg_home_max_lead,
    avg(away_max_lead) AS avg_away_max_lead,
    avg(total_lead_changes) AS avg_lead_changes,
    avg(game_volatility_score) AS avg_volatility
FROM game_labels LEFT JOIN current_schedule USING (game_id)
GROUP BY ROLLUP (season)
HAVING grouping(season) = 1 OR season IN ('2018-19', '2019-20', '2020-21', '2021-22', '2022-23', '2023-24')
