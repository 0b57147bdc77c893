-- uses: current_logs, game_labels
SELECT game_id, team_id,
    count(total_lead_changes) OVER recent AS labelled_games,
    avg(total_lead_changes) OVER recent AS lead_change_frequency,
    avg(if(contains(matchup, '@'), away_max_lead, home_max_lead)) OVER recent AS avg_largest_lead
FROM current_logs LEFT JOIN game_labels USING (game_id)
WINDOW recent AS (PARTITION BY team_id, season ORDER BY game_date, game_id ROWS 9 PRECEDING)
