-- uses: current_logs, game_labels
SELECT game_id, team_id,
    count(*) FILTER (trailed) OVER recent AS trailed_games,
    count(*) FILTER (trailed AND wl = 'W') OVER recent AS comeback_wins,
    comeback_wins / nullif(trailed_games, 0) AS comeback_rate
FROM (
    SELECT *, if(contains(matchup, '@'), home_max_lead, away_max_lead) >= 5 AS trailed
    FROM current_logs LEFT JOIN game_labels USING (game_id)
)
WINDOW recent AS (PARTITION BY team_id, season ORDER BY game_date, game_id ROWS 9 PRECEDING)
