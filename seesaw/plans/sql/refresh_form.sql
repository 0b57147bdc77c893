-- uses: stream_team_form
SELECT * FROM stream_team_form
SEMI JOIN (
    SELECT team_id, season FROM team_games QUALIFY max(fetched_at) OVER (PARTITION BY game_id, team_id) >= '2024-03-15'
) USING (team_id, season)
