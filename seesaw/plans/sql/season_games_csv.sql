-- uses: current_schedule
SELECT game_id, team_id, season, season_type, game_date, nullif(matchup, '') AS matchup
FROM current_schedule
WHERE season_type = 'Regular Season' AND season IN ('2018-19', '2019-20', '2020-21', '2021-22', '2022-23', '2023-24')
